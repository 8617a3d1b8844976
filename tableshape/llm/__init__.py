"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a general function over DataFrames, and below it the query
that applies the operator to a whole ``documents`` table.
"""
