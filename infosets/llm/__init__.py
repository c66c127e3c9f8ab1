"""Preparation of text corpora for training language models: cleaning, de-duplication, scoring and mixing."""
