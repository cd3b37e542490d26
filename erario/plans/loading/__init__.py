"""Incremental load of tax return headers from raw submissions."""
