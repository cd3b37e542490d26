"""Operators that prepare text corpora for training language models. See README.md in this directory.

Documents are rows with an integer `doc_id` and a `text` column. Every operator treats null text as empty, accepts
null and duplicate ids, ignores columns it does not reference, and returns empty output for empty input.
"""
