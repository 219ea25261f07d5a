"""Operators for preparing text corpora: deduplication, cleaning, scoring, tokenising, sharding."""
