"""Structured Streaming jobs that keep tables and indexes up to date."""
