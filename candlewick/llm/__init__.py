"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and input column names. Nothing else in the library depends on
this package. ``queries`` applies the operators to a directory of corpus tables.
"""
