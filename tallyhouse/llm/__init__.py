"""LLM training data preparation: filtering, deduplication, sanitisation, tokenisation and packing.

Operators take and return DataFrames; ``reports`` applies each operator to the source tables.
Nothing else in the library depends on this subpackage.
"""
