"""Corpus preparation for language-model training: filters, dedup, mixing, scoring."""
