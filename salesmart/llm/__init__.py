"""Preparation of text corpora for language models, on Spark."""
