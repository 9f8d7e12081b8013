"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one job that
applies it to a whole table.  Jobs take (spark, source), where ``source``
is a folder with ``documents.parquet``, ``embeddings.parquet`` and
``pages.parquet``.
"""
