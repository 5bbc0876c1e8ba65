"""Operators for preparing training data: documents, web pages and embeddings."""
