"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to stored tables. Nothing else in the library imports this subpackage.
"""
