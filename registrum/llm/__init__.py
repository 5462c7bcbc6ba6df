"""Operators that prepare text for training language models.

Each module implements one DataFrame operator, and `queries` applies them to a data directory.
Nothing else in the library depends on this package.
"""
