"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark: amendments and corrections can arrive years late and must still be processed.
"""
