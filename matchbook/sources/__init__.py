"""Readers and writers: stored tables, CSV files, seeds and paged API bodies."""
