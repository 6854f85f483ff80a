"""Preparing text corpora for language-model training: filters, deduplication, tokenising, packing."""
