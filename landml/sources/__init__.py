"""Readers for the raw landing tables and the delivered text files."""
