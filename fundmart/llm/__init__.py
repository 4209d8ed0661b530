"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over a folder of Parquet tables."""
