"""Structured Streaming ingest of the landing tables into the model's facts."""
