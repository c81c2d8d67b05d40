"""Operators that prepare text corpora and embeddings for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise, an operator reads only
these two columns, treats null text as empty, and returns one result per input row, even for null or duplicate ids.
Empty input produces empty output. Nothing else in the library depends on this package.
"""
