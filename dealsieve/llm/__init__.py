"""Preparation of text corpora for language-model training: extract, score, deduplicate, decontaminate and pack.

Operators take and return DataFrames; `queries` applies them to the tables in a directory. Nothing else
in the library depends on this package.
"""
