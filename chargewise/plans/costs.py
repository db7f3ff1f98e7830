"""Cost allocation queries: the chargeback measures and their slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.operators import pricing, rates as rate_ops
from chargewise.plans.model import Model


def _with_spelling(m: Model, df: DataFrame) -> DataFrame:
    return df.join(m.meter_spellings, "billing_meter_cleaned", "left")


def compute_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost by capacity, workspace and meter (rates rounded to 4 digits)."""
    m = Model(spark, tables_dir)
    out = pricing.total(m.compute_contributions(), ["CapacityName", "WorkspaceName", "billing_meter_cleaned"],
                        "compute_cost")
    return _with_spelling(m, out).select("CapacityName", "WorkspaceName", "billing_meter_cleaned",
                                         "billing_meter", "compute_cost")


def compute_cost_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost with each usage row's own capacity id instead of the workspace snapshot."""
    m = Model(spark, tables_dir)
    out = pricing.total(m.compute_contributions(via="direct"),
                        ["CapacityName", "WorkspaceName", "billing_meter_cleaned"], "compute_cost")
    return _with_spelling(m, out).select("CapacityName", "WorkspaceName", "billing_meter_cleaned",
                                         "billing_meter", "compute_cost")


def storage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage cost: StaticStorageInGb / 30 x unrounded rate, by capacity, workspace and meter."""
    m = Model(spark, tables_dir)
    out = pricing.total(m.storage_contributions(), ["CapacityName", "WorkspaceName", "billing_meter_cleaned"],
                        "storage_cost")
    return _with_spelling(m, out).select("CapacityName", "WorkspaceName", "billing_meter_cleaned",
                                         "billing_meter", "storage_cost")


def item_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost down to item kind and name, at the unrounded rate."""
    m = Model(spark, tables_dir)
    by = ["CapacityName", "WorkspaceName", "ItemKind", "ItemName", "billing_meter_cleaned"]
    out = pricing.total(m.compute_contributions(keep=["ItemKind", "ItemName"], rounded=False), by, "item_cost")
    return _with_spelling(m, out).select(*by, "billing_meter", "item_cost")


def priced_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CU-hours, applied rate and cost at pricing grain (day, capacity, meter, operation)."""
    m = Model(spark, tables_dir)
    c = m.compute_contributions(fact_rows=True)
    by = ["Date", "CapacityName", "billing_meter_cleaned", "OperationName_cleaned"]
    return c.groupBy(*by).agg(
        (F.sum("amount") / F.lit(pricing.SECONDS_PER_HOUR)).alias("cu_hours"),
        F.first("rate").alias("rate"),
        F.sum("fact_rows").alias("usage_rows"),
    ).select(*by, "cu_hours", "rate", (F.col("cu_hours") * F.col("rate")).alias("cost"), "usage_rows")


def compute_cost_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily compute cost per capacity with calendar year and month."""
    m = Model(spark, tables_dir)
    return daily_compute_cost(m)


def daily_compute_cost(m: Model) -> DataFrame:
    out = pricing.total(m.compute_contributions(), ["Date", "CapacityName"], "compute_cost")
    return pricing.with_month(out).select("Date", "CapacityName", "Year", "Month", "compute_cost")


def compute_cost_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost and CU-hours per capacity and cleaned operation."""
    m = Model(spark, tables_dir)
    c = m.compute_contributions().filter(F.col("contribution").isNotNull())
    return c.groupBy("CapacityName", "OperationName_cleaned").agg(
        F.sum("contribution").alias("compute_cost"),
        (F.sum("amount") / F.lit(pricing.SECONDS_PER_HOUR)).alias("cu_hours"))


def compute_cost_by_item_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost per capacity and item kind (NULL kind: items missing from the catalogue)."""
    m = Model(spark, tables_dir)
    return pricing.total(m.compute_contributions(keep=["ItemKind"]), ["CapacityName", "ItemKind"], "compute_cost")


def compute_cost_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost per capacity region and meter."""
    m = Model(spark, tables_dir)
    return pricing.total(m.compute_contributions(), ["region", "billing_meter_cleaned"], "compute_cost")


def compute_cost_by_resource_guid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost with rates taken per resource GUID; usage is priced whole in every slice.

    The rate table carries ResourceGuid as an extra key, so the single join
    on (day, capacity, meter) fans each usage row out to every GUID slice.
    """
    m = Model(spark, tables_dir)
    per_guid = rate_ops.daily_rates(m.billing, extra_keys=["ResourceGuid"])
    c = m.compute_contributions(rate_table=per_guid)
    return pricing.total(c, ["ResourceGuid", "CapacityName", "billing_meter_cleaned"], "compute_cost")


def _monthly(m: Model, by: list[str]) -> DataFrame:
    compute = pricing.total(pricing.with_month(m.compute_contributions()), by, "compute_cost")
    storage = pricing.total(pricing.with_month(m.storage_contributions()), by, "storage_cost")
    both = compute.join(storage, by, "full")
    return both.select(
        *by,
        F.coalesce("compute_cost", F.lit(0.0)).alias("compute_cost"),
        F.coalesce("storage_cost", F.lit(0.0)).alias("storage_cost"),
    ).withColumn("total_cost", F.col("compute_cost") + F.col("storage_cost"))


def cost_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly compute, storage and total cost per capacity."""
    return _monthly(Model(spark, tables_dir), ["CapacityName", "Year", "Month"])


def workspace_chargeback_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly compute, storage and total cost each workspace owes its capacity."""
    out = _monthly(Model(spark, tables_dir), ["CapacityName", "WorkspaceName", "Year", "Month"])
    return out.select("CapacityName", "WorkspaceName", "Year", "Month", "compute_cost", "storage_cost",
                      "total_cost")


def cost_share_by_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workspace's share of its capacity's monthly compute cost.

    Capacity-month totals are an aggregate joined back rather than a window,
    so a capacity with a huge number of workspaces is not one task.
    """
    m = Model(spark, tables_dir)
    by = ["CapacityName", "Year", "Month", "WorkspaceName"]
    per_ws = pricing.total(pricing.with_month(m.compute_contributions()), by, "compute_cost")
    totals = per_ws.groupBy("CapacityName", "Year", "Month").agg(F.sum("compute_cost").alias("_total"))
    return per_ws.join(totals, ["CapacityName", "Year", "Month"]).select(
        *by, "compute_cost", F.try_divide("compute_cost", "_total").alias("share"))


TOP_ITEMS = 10


def top_items_by_cost(spark: SparkSession, tables_dir: str, k: int = TOP_ITEMS) -> DataFrame:
    """The k most expensive items per capacity and month (ties at the boundary kept)."""
    m = Model(spark, tables_dir)
    by = ["CapacityName", "Year", "Month", "WorkspaceName", "ItemKind", "ItemName"]
    c = pricing.with_month(m.compute_contributions(keep=["ItemKind", "ItemName"], rounded=False))
    per_item = pricing.total(c, by, "item_cost")
    return top_k_per_group(per_item, ["CapacityName", "Year", "Month"], "item_cost", k).select(
        *by, "item_cost", "rank")


RANK_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], value: str, k: int, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly larger value) is at most k.

    Each group is first split into hash buckets and ranked within them; a row
    in the global top k is in its bucket's top k, so only those candidates
    reach the final per-group window.  No group is sorted whole in one task.
    """
    salt = F.abs(F.xxhash64(*[c for c in df.columns if c != value])) % buckets
    w_local = Window.partitionBy(*group, "_bucket").orderBy(F.col(value).desc())
    candidates = (df.withColumn("_bucket", salt).withColumn("_local", F.rank().over(w_local))
                  .filter(F.col("_local") <= k).drop("_bucket", "_local"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return candidates.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def month_to_date_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running month-to-date compute cost per capacity and day."""
    m = Model(spark, tables_dir)
    daily = daily_compute_cost(m)
    w = (Window.partitionBy("CapacityName", "Year", "Month").orderBy("Date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("CapacityName", "Date", F.col("compute_cost").alias("daily_cost"),
                        F.sum("compute_cost").over(w).alias("mtd_cost"))


FORECAST_ORIGIN = dt.date(2026, 9, 1)
FORECAST_DAYS = 30
FORECAST_MIN_HISTORY = 14


def forecast_capacity_cost(spark: SparkSession, tables_dir: str, horizon: int = FORECAST_DAYS,
                           min_history: int = FORECAST_MIN_HISTORY, origin: dt.date = FORECAST_ORIGIN) -> DataFrame:
    """Straight-line least-squares forecast of daily compute cost per capacity.

    The fit is closed-form from five sums per capacity (n, Σt, Σy, Σt², Σty),
    one partial aggregate with no per-capacity collection of history.
    """
    m = Model(spark, tables_dir)
    daily = daily_compute_cost(m).withColumn("t", F.datediff("Date", F.lit(origin)).cast("double"))
    sums = daily.groupBy("CapacityName").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("compute_cost").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("compute_cost")).alias("sty"),
        F.max("Date").alias("last_day"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    fit = sums.filter(F.col("n") >= min_history).select(
        "CapacityName", "last_day", F.col("n").alias("history_days"),
        F.try_divide(F.col("n") * F.col("sty") - F.col("st") * F.col("sy"), denom).alias("b"),
        "sy", "st", "n")
    fit = fit.withColumn("b", F.coalesce("b", F.lit(0.0))) \
        .withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    day = F.date_add("last_day", F.col("k"))
    return ahead.select(
        "CapacityName", day.alias("Date"),
        (F.col("a") + F.col("b") * F.datediff(day, F.lit(origin)).cast("double")).alias("forecast"),
        F.col("b").alias("slope"), "history_days")
