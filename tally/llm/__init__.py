"""Operators that prepare text for training language models.

Each module holds one operator; `graph` and `words` hold what several of them share.
The rest of the library does not import this package.
"""
