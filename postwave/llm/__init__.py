"""Operators that prepare large text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to whole tables.  Nothing outside this package imports it.
"""
