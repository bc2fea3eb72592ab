"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column, either of which may contain nulls or
duplicates. Unless documented otherwise, an operator returns one row per input row, with all input columns plus its
output columns. Outputs overwrite input columns of the same name. Nothing else in roadflow depends on this package.
"""
