"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies
them to a folder of tables.  Nothing outside this package imports it.
"""
