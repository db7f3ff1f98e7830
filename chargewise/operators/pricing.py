"""Allocation of billed rates to metered consumption.

A fact row reaches a capacity (through the workspace snapshot, or directly by
its own capacity id), a meter (through the mapping on the cleaned operation)
and a rate cell (day, capacity name, meter).  Rows lacking any link
contribute nothing, and no rate carries over from another day.

Facts are first reduced to the pricing grain plus whatever columns the
caller wants to keep, so the joins see one row per (link key, day,
operation, kept columns) instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions import date_parts, priced_amount

SECONDS_PER_HOUR = 3600.0
DAYS_PER_MONTH = 30.0


def workspace_capacity_links(workspaces: DataFrame, capacities: DataFrame, keep=()) -> DataFrame:
    """CapacityWorkspaceKey -> WorkspaceName, capacityId, CapacityName, region, and the workspace's `keep` columns.

    Rows equal in the linked columns count once (copies of a snapshot row
    link once, and only those columns are read); a key with several
    workspace names, or a capacity id with several names or regions, links
    to each of them.
    """
    w = workspaces.select("CapacityWorkspaceKey", "WorkspaceName", "PremiumCapacityId", *keep).distinct()
    c = capacities.select("capacityId", "CapacityName", "region").distinct()
    return w.join(c, w["PremiumCapacityId"] == c["capacityId"]).select(
        "CapacityWorkspaceKey", "WorkspaceName", "capacityId", "CapacityName", "region", *keep)


def direct_capacity_links(capacities: DataFrame) -> DataFrame:
    """capacityId -> CapacityName, region (rows equal in those columns count once)."""
    return capacities.select("capacityId", "CapacityName", "region").distinct()


def link(fact: DataFrame, value: str, links: DataFrame, meters: DataFrame, keep=(),
         via: str = "workspace") -> DataFrame:
    """Fact rows reduced to (link key, Date, operation, keep) and linked to capacity and meter.

    value is summed (NULLs ignored) into `amount`; `fact_rows` counts fact rows.
    via='workspace' links by CapacityWorkspaceKey and takes WorkspaceName from
    the snapshot; via='direct' links by the fact's own capacityId and keeps
    the fact's WorkspaceName.
    """
    if via == "workspace":
        link_key, grain = "CapacityWorkspaceKey", ["CapacityWorkspaceKey"]
    elif via == "direct":
        link_key, grain = "capacityId", ["capacityId", "WorkspaceName"]
    else:
        raise ValueError(f"unknown capacity path {via!r}")
    keep = [k for k in keep if k not in grain]
    reduced = (fact.filter(F.col(link_key).isNotNull() & F.col("OperationName_cleaned").isNotNull())
               .groupBy(*grain, "Date", "OperationName_cleaned", *keep)
               .agg(F.sum(value).alias("amount"), F.count(F.lit(1)).alias("fact_rows")))
    metered = reduced.join(meters, reduced["OperationName_cleaned"] == meters["operation_cleaned"]) \
        .drop("operation_cleaned")
    return metered.join(links, link_key)


def price(linked: DataFrame, rates: DataFrame, rate_col: str, per: float) -> DataFrame:
    """Linked rows with the rate of their cell and contribution = amount / per x rate."""
    r = rates.select(
        F.col("UsageDate").alias("_d"), F.col("ResourceName").alias("_c"),
        F.col("Meter_cleaned").alias("_m"), F.col(rate_col).alias("rate"),
        *[c for c in rates.columns if c not in ("UsageDate", "ResourceName", "Meter_cleaned",
                                                  "rate", "rate_rounded", "lines", "currencies")])
    joined = linked.join(r, (linked["Date"] == r["_d"]) & (linked["CapacityName"] == r["_c"])
                         & (linked["billing_meter_cleaned"] == r["_m"]))
    return joined.drop("_d", "_c", "_m").withColumn(
        "contribution", priced_amount("amount", per, "rate"))


def unpriced(linked: DataFrame, rates: DataFrame) -> DataFrame:
    """Linked rows whose (Date, CapacityName, meter) has no rate cell."""
    cells = rates.select(F.col("UsageDate").alias("Date"), F.col("ResourceName").alias("CapacityName"),
                         F.col("Meter_cleaned").alias("billing_meter_cleaned"))
    return linked.join(cells, ["Date", "CapacityName", "billing_meter_cleaned"], "left_anti")


def with_month(df: DataFrame, day_col: str = "Date") -> DataFrame:
    year, month = date_parts(day_col)
    return df.withColumn("Year", year).withColumn("Month", month)


def total(contributions: DataFrame, by: list[str], name: str) -> DataFrame:
    """Sum of contributions by the given columns; groups with no contribution are dropped."""
    return (contributions.filter(F.col("contribution").isNotNull())
            .groupBy(*by).agg(F.sum("contribution").alias(name)))


def join_calendar(fact: DataFrame, calendar: DataFrame, day_col: str = "Date") -> DataFrame:
    """Each fact row with its calendar Year and Month (NULL for days the calendar lacks)."""
    cal = calendar.select(F.col("Date").alias("_cal_day"), "Year", "Month")
    return fact.join(cal, fact[day_col] == cal["_cal_day"], "left").drop("_cal_day")


def join_billing_dimensions(billing: DataFrame, capacities: DataFrame, meters: DataFrame) -> DataFrame:
    """Each billing row once, with its capacity (exact name match) and its meter's display name.

    capacities: rows with extracted_at; of several with one name the latest, then
    the smallest id, counts.  meters: one display name per cleaned meter.  Names
    matching nothing leave the attributes NULL.
    """
    attributes = ["capacityId", "region", "sku", "Owners"]
    latest = Window.partitionBy("CapacityName").orderBy(F.col("extracted_at").desc(), "capacityId")
    c = (capacities.filter(F.col("CapacityName").isNotNull()).withColumn("_n", F.row_number().over(latest)).filter("_n = 1")
         .select(F.col("CapacityName").alias("ResourceName"), *attributes))
    mt = meters.select(F.col("billing_meter_cleaned").alias("Meter_cleaned"), "billing_meter")
    return billing.join(c, "ResourceName", "left").join(mt, "Meter_cleaned", "left").select(
        *billing.columns, *attributes, "billing_meter")
