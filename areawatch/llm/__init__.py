"""Operators that prepare text collections for training language models.

Each module holds one operator of its own: a function from DataFrames to a
DataFrame that runs on whole texts. ``queries`` applies them to stored tables.
"""
