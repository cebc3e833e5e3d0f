"""Readers and writers for typed tables, CSV feeds, job outputs and incrementally updated tables."""
