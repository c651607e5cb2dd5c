"""Operators that turn a web crawl into training data: filtering, deduplication, scoring and tokenization.

Documents are rows with `doc_id` and `text`. Null text is treated as empty. Operators that add columns overwrite
existing columns of the same name and preserve all others.
"""
