"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface of DataFrames; ``jobs``
applies them to a folder of tables.  Text work runs on whole Arrow batches as
NumPy arrays over UTF-8 bytes (``words``), so a text is never walked character
by character in Python; Spark partitions, shuffles and aggregates the rest.
"""
