"""Operators for preparing language-model training text from a table of documents."""
