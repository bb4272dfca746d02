"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator that takes and returns DataFrames;
``playmart.llm.queries`` holds the runnable jobs over the landed tables.
"""
