"""Embedding models and matrix operations for vector search over Arrow batches."""
