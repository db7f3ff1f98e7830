"""Typed rows from billing API response bodies.

A body carries column descriptors (properties.columns[].name) and positional
rows (properties.rows).  Rows are exploded and each value is found by the
position of its column name, so the column order may differ between bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "struct<properties: struct<nextLink: string, columns: array<struct<name: string, type: string>>,"
    " rows: array<array<string>>>>"
)

# Names of the values a billing line carries and the type each is read as.
LINE_VALUES = (
    ("PreTaxCost", "double"),
    ("UsageQuantity", "double"),
    ("UsageDate", "bigint"),
    ("ResourceId", "string"),
    ("Meter", "string"),
    ("ResourceGuid", "string"),
    ("MeterSubCategory", "string"),
    ("Currency", "string"),
)


def billing_response_rows(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """One typed row per element of properties.rows of every body."""
    parsed = responses.select(
        "response_id", "pulled_at", F.from_json(F.col(body_col), BODY_SCHEMA).alias("b")
    )
    exploded = parsed.select(
        "response_id",
        "pulled_at",
        F.col("b.properties.columns.name").alias("names"),
        F.posexplode(F.col("b.properties.rows")).alias("row_idx", "vals"),
    )
    # Value lists are read as strings; each name is looked up by its first
    # position among the descriptors, so a missing name or a short row gives NULL.
    paired = exploded.select("response_id", "row_idx", "pulled_at", "names", "vals")
    values = []
    for name, kind in LINE_VALUES:
        pos = F.array_position(F.col("names"), F.lit(name))
        raw = F.when(pos > 0, F.get(F.col("vals"), (pos - 1).cast("int")))
        if kind == "string":
            values.append(raw.alias(name))
        elif kind == "bigint":
            # Whole numbers may arrive as 20260901 or 20260901.0.
            values.append(F.coalesce(raw.try_cast("bigint"), raw.try_cast("double").try_cast("bigint")).alias(name))
        else:
            values.append(raw.try_cast(kind).alias(name))
    return paired.select("response_id", F.col("row_idx").cast("int").alias("row_idx"), "pulled_at", *values)
