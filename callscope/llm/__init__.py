"""Preparation of language-model training data: filters, deduplication, mixing, formatting, tokenizing.

Operators take DataFrames and column names and return DataFrames; ``jobs``
applies them to a folder of tables.  Nothing outside this package imports it.
"""
