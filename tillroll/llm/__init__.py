"""Corpus preparation: filtering, deduplication, mixing, packing and formatting of training text."""
