"""Operators for preparing text corpora: deduplication, filtering, encoding, packing and archives."""
