"""Operators that prepare text, chats and embeddings for training language models.

This package may use the library's shared helpers, but no other package depends on it.
"""
