"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents, vectors or pages.
Nothing else in the package depends on this subpackage.
"""
