"""Operators that turn a raw corpus into training data for a language model.

The rest of the library does not depend on this package. ``jobs`` applies the operators to whole tables.
"""
