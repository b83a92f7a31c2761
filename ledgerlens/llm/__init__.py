"""Preparation of text corpora for training language models: quality rules and scores,
near-duplicate detection, private data, secrets, source mixing, packing and token files."""
