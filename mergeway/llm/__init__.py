"""Operators that turn raw web text into training data: search, deduplication, scoring, mixing, packing.

Each module holds one operator with its own interface on DataFrames; ``jobs`` applies
them to landed tables. Nothing else in the library imports this package.
"""
