"""Operators that turn a corpus of documents, pages and chats into training data."""
