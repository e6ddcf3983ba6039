"""Structured Streaming loaders and monitors over landed responses."""
