"""Readers and writers: typed tables, read files, text indexes and intermediate tables."""
