"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`skuflow.llm.queries` applies every
operator to the landed ``documents`` or ``pages`` tables. Nothing else in the library
imports this package.
"""
