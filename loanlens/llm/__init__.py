"""Operators that prepare text corpora and embeddings for training language
models: filtering, deduplication, secret scans, token counts, encoding,
packing, language-model scores and exact vector search.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
