"""Operators for preparing text corpora: cleaning, deduplication,
decontamination, tokenizing, and their named queries (``queries.py``)."""
