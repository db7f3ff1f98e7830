"""Readers of the raw landing tables, page and response extraction, and sinks."""
