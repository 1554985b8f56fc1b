"""Preparing documents for training language models.

Each module holds one operation on a table of documents; ``jobs`` applies
them to a folder of tables.  Nothing else in the library depends on this
subpackage.
"""
