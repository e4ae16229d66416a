"""Preparing text corpora for language-model training: dedup, filters, tokens."""
