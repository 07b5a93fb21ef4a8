"""Prepare text for training language models: filter, deduplicate, scan, tokenize, shard and search it.

Operators take DataFrames of documents with an integer ``doc_id`` column and a ``text`` column.
Reporting operators read only the columns they name. Operators that filter or rewrite documents
pass all other columns through unchanged, regardless of their names.
"""
