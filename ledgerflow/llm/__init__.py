"""Preparing text corpora for language-model training: cleaning, deduplication, scoring,
search and token output, as DataFrame jobs over ``documents``-like tables."""
