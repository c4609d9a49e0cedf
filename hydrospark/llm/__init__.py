"""Operators for text corpora: cleaning, deduplication, tokenising, sharding."""
