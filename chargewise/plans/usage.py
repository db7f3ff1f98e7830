"""Usage and storage queries: facts, repeats, lateness, anomalies and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.functions import normalize_key, parse_day, utc_date
from chargewise.operators import pricing
from chargewise.plans.billing import counted_copies, with_repeats, write_split
from chargewise.plans.model import Model
from chargewise.sources import store
from chargewise.sources.calendar import DEFAULT_DAYS, DEFAULT_START, calendar


def daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete usage fact from every usage row, as a bulk load without marks."""
    return Model(spark, tables_dir).usage


def daily_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete storage fact, named by the latest workspace snapshot."""
    return Model(spark, tables_dir).storage


def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CU and duration per capacity, workspace and day, keeping usage that reaches no capacity."""
    m = Model(spark, tables_dir)
    w = m.workspaces.select("CapacityWorkspaceKey", "WorkspaceName", "PremiumCapacityId").distinct()
    c = m.capacities.select(F.col("capacityId").alias("PremiumCapacityId"), "CapacityName").distinct()
    names = w.join(c, "PremiumCapacityId", "left").drop("PremiumCapacityId")
    u = m.usage.select("CapacityWorkspaceKey", "Date", "sum_CU", "sum_duration", "ItemKind", "ItemName")
    joined = u.join(names, "CapacityWorkspaceKey", "left")
    item = F.when(F.col("ItemKind").isNotNull() & F.col("ItemName").isNotNull(), F.struct("ItemKind", "ItemName"))
    return joined.groupBy("CapacityName", "WorkspaceName", "Date").agg(
        F.sum("sum_CU").alias("cu_seconds"), F.sum("sum_duration").alias("duration_seconds"),
        F.count_distinct(item).alias("items"), F.count(F.lit(1)).alias("fact_rows"))


def dedupe_usage_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct metering window with first and last landing and copy count."""
    u = Model(spark, tables_dir).raw.usage_extract
    return u.groupBy(*schemas.USAGE_WINDOW).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("copies"))


def usage_row_checks(usage: DataFrame, items: DataFrame) -> DataFrame:
    """Every usage row with the first check it fails (`_reason`, NULL when it passes).

    Among rows of one metering window (NULLs equal) the survivor is one row
    with the earliest landing; every other row repeats it.
    """
    cols = schemas.USAGE_EXTRACT.fieldNames()
    tagged = counted_copies(usage.select(*cols), schemas.USAGE_WINDOW, order=["landed_at"])
    known = items.select("ItemId").distinct().withColumn("_known", F.lit(True))
    g = tagged.join(known, "ItemId", "left")
    reason = (F.when(F.col("OperationName").isNull() | (normalize_key("OperationName") == ""), "null_operation")
              .when(F.col("sum_CU").isNull() & F.col("sum_duration").isNull(), "no_values")
              .when(F.col("_known").isNull(), "unknown_item"))
    return with_repeats(g.withColumn("_reason", reason), cols)


def validate_usage_extract(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Usage rows no cost can use or that repeat another row, with the first failing reason.

    Failing rows are written to a quarantine table and read back; the other rows
    are written beside it, to a table of the same name with `_passed` added.
    """
    m = Model(spark, tables_dir)
    path = quarantine_path or f"{store.new_store(spark, 'quarantine')}/usage_extract"
    return write_split(usage_row_checks(m.raw.usage_extract, m.raw.item_extract), schemas.USAGE_EXTRACT.fieldNames(), path)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows, late CU and the longest delay per metered day."""
    u = Model(spark, tables_dir).raw.usage_extract
    d = F.to_date("Date")
    delay = F.datediff(utc_date("landed_at"), d) - 1
    rows = u.select(d.alias("Date"), delay.alias("delay"), "sum_CU")
    late = F.col("delay") >= 1
    return rows.groupBy("Date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("sum_CU"))), F.lit(0.0)).alias("late_cu"),
        F.max("delay").cast("int").alias("max_delay_days"))


def idle_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued items with no metered usage at all."""
    m = Model(spark, tables_dir)
    used = m.raw.usage_extract.select("ItemId").distinct()
    return m.raw.item_extract.join(used, "ItemId", "left_anti").select(
        "ItemId", "WorkspaceId", "WorkspaceName", "ItemKind", "ItemName")


def item_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items sharing workspace, kind and name, with their combined CU."""
    m = Model(spark, tables_dir)
    key = ["WorkspaceId", "ItemKind", "ItemName"]
    items = m.raw.item_extract.filter(F.col("ItemName").isNotNull()).select("ItemId", *key)
    groups = items.groupBy(*key).agg(F.sort_array(F.collect_set("ItemId")).alias("item_ids")) \
        .filter(F.size("item_ids") > 1)
    members = groups.select(*key, F.explode("item_ids").alias("ItemId"))
    cu = (m.raw.usage_extract.select(*schemas.USAGE_WINDOW).join(members.select("ItemId"), "ItemId", "left_semi").dropDuplicates()
          .groupBy("ItemId").agg(F.sum("sum_CU").alias("cu")))
    per_group = members.join(cu, "ItemId", "left").groupBy(*key).agg(
        F.coalesce(F.sum("cu"), F.lit(0.0)).alias("cu_seconds"))
    return groups.join(per_group, key).select(*key, "item_ids", "cu_seconds")


SPIKE_HISTORY_DAYS = 28
SPIKE_MIN_HISTORY = 7
SPIKE_SIGMAS = 3.0


def usage_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-days whose CU exceeds the mean of the item's previous 28 days by over 3 standard deviations.

    Usage is reduced to one row per item-day first, so the per-item window
    holds days, not raw rows, even for an item with most of the traffic.
    """
    u = Model(spark, tables_dir).raw.usage_extract.select(*schemas.USAGE_WINDOW).dropDuplicates()
    daily = (u.groupBy("ItemId", F.to_date("Date").alias("Date")).agg(F.sum("sum_CU").alias("cu"))
             .filter(F.col("cu").isNotNull()))
    day_no = F.datediff("Date", F.lit(dt.date(1970, 1, 1)))
    w = (Window.partitionBy("ItemId").orderBy(day_no)
         .rangeBetween(-SPIKE_HISTORY_DAYS, -1))
    stats = daily.select(
        "ItemId", "Date", "cu",
        F.count("cu").over(w).alias("n"),
        F.avg("cu").over(w).alias("mean_cu"),
        F.stddev_pop("cu").over(w).alias("std_cu"))
    z = (F.col("cu") - F.col("mean_cu")) / F.col("std_cu")
    return (stats.filter((F.col("n") >= SPIKE_MIN_HISTORY) & (F.col("std_cu") > 0))
            .select("ItemId", "Date", "cu", "mean_cu", "std_cu", z.alias("z"))
            .filter(F.col("z") > SPIKE_SIGMAS))


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct items per capacity and day (about 2% error)."""
    m = Model(spark, tables_dir)
    items = m.raw.item_extract.select("ItemId", "capacityId").filter(F.col("capacityId").isNotNull())
    u = m.raw.usage_extract.select("ItemId", F.to_date("Date").alias("Date"))
    return (u.join(items, "ItemId").groupBy("capacityId", "Date")
            .agg(F.approx_count_distinct("ItemId", 0.01).cast("double").alias("approx_items")))


def approx_cu_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sum_CU per cleaned operation."""
    u = Model(spark, tables_dir).usage.filter(F.col("sum_CU").isNotNull())
    q = F.percentile_approx("sum_CU", [0.5, 0.9, 0.99], 10000)
    per = u.groupBy("OperationName_cleaned").agg(F.count(F.lit(1)).alias("fact_rows"), q.alias("q"))
    return per.select("OperationName_cleaned", "fact_rows", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def unmapped_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage and storage operations whose cleaned name has no mapping, with the unpriced amount."""
    m = Model(spark, tables_dir)
    mapped = m.mapping.select(F.col("operation_cleaned").alias("OperationName_cleaned")) \
        .filter(F.col("OperationName_cleaned").isNotNull()).distinct()

    def side(fact: DataFrame, source: str, value: str) -> DataFrame:
        unmapped = fact.join(mapped, "OperationName_cleaned", "left_anti")
        return unmapped.groupBy("OperationName_cleaned").agg(
            F.sum(value).alias("amount"), F.count(F.lit(1)).alias("fact_rows"),
            F.min("Date").alias("first_day"), F.max("Date").alias("last_day")
        ).select(F.lit(source).alias("source"), "*")

    return side(m.usage, "usage", "sum_CU").unionByName(side(m.storage, "storage", "StaticStorageInGb"))


def unpriced_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped usage reaching a capacity and meter but finding no rate on its day."""
    m = Model(spark, tables_dir)
    missing = pricing.unpriced(m.usage_links(fact_rows=True), m.rates)
    return missing.groupBy("Date", "CapacityName", "billing_meter_cleaned").agg(
        (F.sum("amount") / F.lit(pricing.SECONDS_PER_HOUR)).alias("cu_hours"),
        F.sum("fact_rows").alias("usage_rows"))


def storage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of stored GB per workspace."""
    s = Model(spark, tables_dir).storage
    daily = s.groupBy("WorkspaceId", "Date").agg(F.sum("StaticStorageInGb").alias("static_gb")) \
        .filter(F.col("static_gb").isNotNull())
    w = Window.partitionBy("WorkspaceId").orderBy("Date")
    prev_gb = F.lag("static_gb").over(w)
    out = daily.select("WorkspaceId", "Date", "static_gb", F.lag("Date").over(w).alias("previous_date"),
                       prev_gb.alias("_prev"))
    change = F.col("static_gb") - F.col("_prev")
    return out.select("WorkspaceId", "Date", "static_gb", "previous_date", change.alias("change_gb"),
                      F.when(F.col("_prev") != 0, change / F.col("_prev")).alias("pct_change"))


def calendar_gaps(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_START,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Fact days the generated calendar lacks, per fact: the days a calendar join would drop."""
    m = Model(spark, tables_dir)
    cal = calendar(spark, start, days)

    def side(df: DataFrame, fact: str, day: str) -> DataFrame:
        per_day = df.filter(F.col(day).isNotNull()).groupBy(F.col(day).alias("Date")) \
            .agg(F.count(F.lit(1)).alias("fact_rows"))
        outside = pricing.join_calendar(per_day, cal).filter(F.col("Year").isNull())
        return outside.select(F.lit(fact).alias("fact"), F.col("Date").alias("day"), "fact_rows")

    return (side(m.usage, "usage", "Date").unionByName(side(m.storage, "storage", "Date"))
            .unionByName(side(m.billing, "billing", "UsageDate")))


def build_calendar(spark: SparkSession, tables_dir: str, start: dt.date | None = None, days: int | None = None,
                   calendar_path: str | None = None) -> DataFrame:
    """The calendar table: `days` days from start, by default the whole years that usage, storage and billing touch.

    The stored table (in a folder of this run unless a path is given) is replaced.
    """
    raw = Model(spark, tables_dir).raw
    if start is None:
        found = (raw.usage_extract.select(F.to_date("Date").alias("d")).unionByName(raw.storage_extract.select(F.to_date("Date").alias("d")))
                 .unionByName(raw.billing_lines.select(parse_day("UsageDate").alias("d"))).agg(F.min("d"), F.max("d")).first())
        start = dt.date(found[0].year, 1, 1) if found[0] else dt.date(2025, 1, 1)
        days = (dt.date(found[1].year, 12, 31) - start).days + 1 if found[0] else 0
    path = calendar_path or f"{store.new_store(spark, 'model')}/calendar"
    store.write_snapshot(calendar(spark, start, days), path, schemas.CALENDAR)
    return spark.read.schema(schemas.CALENDAR).parquet(path)
