"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, vectors or chat
messages; ``jobs`` applies them to the tables of a folder.
"""
