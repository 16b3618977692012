"""Operators that prepare text corpora for language-model training.

Each operator is a function from DataFrames to DataFrames; ``queries`` holds
the ready-made jobs over the stored tables.
"""
