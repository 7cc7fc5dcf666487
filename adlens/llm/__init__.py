"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrames and
parameters in, a DataFrame out).  ``jobs`` applies them to the ``documents``,
``pages``, ``conversations``, ``embeddings`` and ``benchmark`` tables of a data
folder.
"""
