"""Operators for preparing text corpora: search, sharding, deduplication,
quality scoring, packing, mixing, URL rules and token counts."""
