"""Persisted vector indexes and similarity search."""
