"""Operators that prepare text corpora for training language models.

Each module contains either one DataFrame-to-DataFrame operator or shared helpers.
``queries`` applies the operators to a data directory. Nothing else in the library imports this package.
"""
