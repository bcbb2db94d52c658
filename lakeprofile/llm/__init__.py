"""Preparing text corpora for language-model training: deduplication, search, scoring, filtering, mixing and encoding."""
