"""Operators for building language-model training corpora from a table of documents."""
