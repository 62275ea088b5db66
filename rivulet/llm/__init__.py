"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ...) and, below it, a job that applies the operator to
the ``documents`` table of a folder and returns a digest of its result, one
row per document or piece, which is easy to compare between runs.
"""
