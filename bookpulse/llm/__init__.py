"""Preparation of training text for language models: filters, deduplication, tokens, packing and search."""
