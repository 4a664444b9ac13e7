"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and, below it, a ``run_<name>``
job that applies the operator to the ``documents`` or ``embeddings`` table of a
folder.  All operators read only the columns they name, so further columns of
an input never clash with theirs.
"""
