"""Readers for landed data and fetchers for the live monitoring API."""
