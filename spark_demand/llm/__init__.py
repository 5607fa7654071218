"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a function of ``(spark, data_dir)``
that applies it to the corpus tables in that folder.  Nothing outside this package imports it.
"""
