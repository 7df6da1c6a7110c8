"""Readers and writers: input tables, CSV and JSON feeds, databases and stored tables."""
