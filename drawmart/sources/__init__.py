"""Readers of the raw feeds, lookup tables and landed files, and the table sinks."""
