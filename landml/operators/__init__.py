"""Relational operators over DataFrames: parse, ingest, upsert, join, profile, model."""
