"""Structured Streaming jobs that keep the landing outputs current as lines arrive."""
