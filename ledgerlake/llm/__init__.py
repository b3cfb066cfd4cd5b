"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames, and the
job that runs it over the ``documents`` (or ``conversations``) table of a folder.
"""
