"""Training-data preparation over text corpora.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the tables of a folder. Nothing outside this subpackage imports it.
"""
