"""Preparing text corpora for language-model training: tokens, duplicates, private data, mixing."""
