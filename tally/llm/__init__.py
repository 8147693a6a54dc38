"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the
``documents`` table. Functions that run inside tasks are pickled by value, so
executors need only the third-party packages, not this one.
"""
