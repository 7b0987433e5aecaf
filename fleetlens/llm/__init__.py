"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operator: it takes a DataFrame of documents, pages or
vectors and returns a DataFrame.  ``queries`` applies the operators to whole
tables read from a folder.
"""
