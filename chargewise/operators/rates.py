"""Daily unit rates per billing day, capacity name and cleaned meter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_CELL = ["UsageDate", "ResourceName", "Meter_cleaned"]
COMPUTE_RATE_DIGITS = 4


def daily_rates(billing: DataFrame, extra_keys=()) -> DataFrame:
    """Highest line rate per cell (not a weighted mean), and its 4-digit rounding.

    NULL keys form cells of their own; cells without any rate are dropped.
    F.round on a double rounds half away from zero on the value's shortest
    decimal form.
    """
    keys = list(extra_keys) + RATE_CELL
    rates = (billing.groupBy(*keys)
             .agg(F.max("Rate").alias("rate"),
                  F.count(F.lit(1)).alias("lines"),
                  F.count_distinct("Currency").alias("currencies")))
    return rates.filter(F.col("rate").isNotNull()).select(
        *keys, "rate", F.round("rate", COMPUTE_RATE_DIGITS).alias("rate_rounded"), "lines", "currencies")
