"""Preparing text corpora: filtering, deduplication, privacy, packing and web archives."""
