"""Pluggable model interfaces, offline implementations and HTTP clients."""
