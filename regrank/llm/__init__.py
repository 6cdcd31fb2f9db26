"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and one
query, a function of (spark, folder of Parquet tables), that applies it to the
whole ``documents`` or ``embeddings`` table.
"""
