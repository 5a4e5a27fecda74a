"""Corpus preparation for language model training: cleaning, deduplication, packing and storage.

Unless noted otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns. They process
whole documents, and each docstring describes how nulls, duplicates and other edge cases are handled.
Nothing else in the library depends on this package.
"""
