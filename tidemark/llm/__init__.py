"""Operators that prepare text and embeddings for language-model training.

Every operator takes and returns DataFrames. ``jobs`` applies them to a folder
of tables; nothing else in the library imports this package.
"""
