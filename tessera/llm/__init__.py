"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to the
landed ``documents`` (or ``embeddings``) table.  Nothing else in the library
imports this package.
"""
