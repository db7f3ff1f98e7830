"""Reusable DataFrame -> DataFrame building blocks of the cost model."""
