"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a documents (or pages, or embeddings)
DataFrame; ``jobs`` applies them to the tables of a folder.
"""
