"""Operators for preparing text corpora: cleaning, deduplication, sharding, tokenising and search.

Each module holds one operator over ordinary DataFrames; ``jobs`` applies them
to the tables of a data folder. Nothing outside this subpackage imports it.
"""
