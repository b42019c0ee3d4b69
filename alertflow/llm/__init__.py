"""Preparing text corpora for language-model training: cleaning, scoring, deduplication, packing."""
