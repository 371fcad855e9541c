"""Operators for preparing text corpora: deduplication, filtering, search, mixing and packing."""
