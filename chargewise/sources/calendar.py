"""Generated calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_DAYS = 365


def calendar(spark: SparkSession, start: dt.date = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row per day from start: Date, Year, Month."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(day.alias("Date"))
            .select("Date", F.year("Date").alias("Year"), F.month("Date").alias("Month")))
