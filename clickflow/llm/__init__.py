"""Preparation of text corpora for training language models: quality rules,
de-duplication, decontamination, sharding, tokenisation and file formats."""
