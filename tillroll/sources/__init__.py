"""Readers and writers: the four store tables, the CSV exchange format and the cleaning load."""
