"""Operators that turn a corpus into training data for language models.

Each module implements one DataFrame-to-DataFrame operator; ``queries`` applies them to a folder
of Parquet tables. Nothing else in the library depends on this subpackage.
"""
