"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to whole
tables.  Operators read only the columns that they name and return the key
column with columns of their own, so further input columns never clash.
"""
