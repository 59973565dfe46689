"""Data sources and sinks: folders, catalog tables, the web and shared scratch space."""
