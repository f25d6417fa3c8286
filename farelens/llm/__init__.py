"""Operators for language-model training data: each reads a table of documents (``doc_id``, ``text``)."""
