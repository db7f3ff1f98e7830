"""Incremental loads into a store of model tables.

Each load reads its mark (the latest stored day) from the store, takes the
raw rows landed by the run instant R for the days after the mark, and
appends them partitioned by day; dimensions are replaced whole.  Only the
one-row mark reaches the driver.  Every table commits on its own, so a
stop leaves the tables already written intact, and a rerun at the same R
appends nothing.

Unless a store folder is given, each call uses a fresh folder under the
cluster's shared folder (spark.checkpoint.dir).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.functions import parse_day, path_segment
from chargewise.operators import facts, mapping, snapshots
from chargewise.sources import store
from chargewise.sources.calendar import calendar
from chargewise.sources.extracts import Tables
from chargewise.sources.responses import LINE_VALUES, billing_response_rows

METERING_LOOKBACK_DAYS = 30
BILLING_LOOKBACK_DAYS = 20
RELOAD_DAYS = 7
SUBSCRIPTION_SEGMENT = 2


class EmptyWindowError(RuntimeError):
    """The billing window [mark + 1, today] holds no day."""


def to_utc(instant) -> dt.datetime:
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


ARRIVAL_COLUMNS = {
    "usage_extract": "landed_at",
    "storage_extract": "landed_at",
    "billing_lines": "pulled_at",
    "billing_responses": "pulled_at",
    "capacity_extract": "extracted_at",
    "workspace_extract": "extracted_at",
}
METERING_INPUTS = ("capacity_extract", "workspace_extract", "usage_extract", "storage_extract")


def latest_landing(spark: SparkSession, tables_dir: str, tables=tuple(ARRIVAL_COLUMNS)) -> dt.datetime:
    """Default run instant: the latest arrival time among the given landing tables."""
    raw = Tables(spark, tables_dir)
    parts = [getattr(raw, t).select(F.max(ARRIVAL_COLUMNS[t]).alias("t")) for t in tables]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return to_utc(u.agg(F.max("t")).first()[0])


def run_instant(spark: SparkSession, tables_dir: str, run_at, tables) -> dt.datetime:
    return to_utc(run_at) if run_at is not None else latest_landing(spark, tables_dir, tables)


def high_water_mark(spark: SparkSession, path: str, day_col: str, today: dt.date, lookback: int) -> dt.date:
    """Latest stored day, or today - lookback when the table is missing or holds no day; no data file is opened."""
    latest = store.latest_day(spark, path, day_col)
    return latest if latest is not None else today - dt.timedelta(days=lookback)


def day_range(col: str, after: dt.date, through: dt.date):
    """after < date(col) <= through, written on the raw timestamp so Parquet can skip row groups."""
    lo = dt.datetime.combine(after + dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(through + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(col) < F.lit(hi).cast("timestamp_ntz"))


class Store:
    """Paths of the stored model tables under one folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or store.new_store(spark, "store")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema) -> DataFrame:
        return store.read_or_empty(self.spark, self.path(table), schema)


def _appended(st: Store, table: str, schema, day_col: str, after: dt.date, through: dt.date) -> DataFrame:
    """Stored rows of the days one load appended (days are never appended twice)."""
    cols = [f.name for f in schema.fields]
    df = st.read(table, schema)
    return df.filter((F.col(day_col) > F.lit(after)) & (F.col(day_col) <= F.lit(through))).select(*cols)


# Dimensions ---------------------------------------------------------------

def refresh_capacities(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime) -> int:
    snap = snapshots.capacities_snapshot(raw.capacity_extract, upto=run_at)
    store.write_snapshot(snap, st.path("capacities"), schemas.CAPACITIES)
    return spark.read.parquet(st.path("capacities")).count()


def refresh_workspaces(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime) -> int:
    snap = snapshots.workspaces_snapshot(raw.workspace_extract, upto=run_at)
    store.write_snapshot_replace_schema(snap, st.path("workspaces"))
    return spark.read.parquet(st.path("workspaces")).count()


def load_capacities(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None) -> DataFrame:
    """Replace the capacities table with the latest capacity snapshot extracted by R."""
    run_at = run_instant(spark, tables_dir, run_at, ("capacity_extract",))
    st = Store(spark, store_dir)
    refresh_capacities(spark, Tables(spark, tables_dir), st, run_at)
    return st.read("capacities", schemas.CAPACITIES)


def load_workspaces(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None) -> DataFrame:
    """Replace the workspaces table with the latest workspace snapshot, keyed by capacity and workspace."""
    run_at = run_instant(spark, tables_dir, run_at, ("workspace_extract",))
    st = Store(spark, store_dir)
    refresh_workspaces(spark, Tables(spark, tables_dir), st, run_at)
    return st.read("workspaces", schemas.WORKSPACES)


# Facts --------------------------------------------------------------------

def append_usage(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime):
    """Append finished usage days after the stored mark; returns (rows, mark, last day)."""
    today = run_at.date()
    mark = high_water_mark(spark, st.path("usage_fact"), "Date", today, METERING_LOOKBACK_DAYS)
    through = today - dt.timedelta(days=1)
    rows = raw.usage_extract.filter((F.col("landed_at") <= F.lit(run_at)) & day_range("Date", mark, through))
    batch = facts.usage_fact(rows, raw.item_extract)
    n = store.append_if_nonempty(spark, batch, st.path("usage_fact"), "Date")
    return n, mark, through


def append_storage(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime):
    """Append finished storage days after the stored mark; returns (rows, mark, last day)."""
    today = run_at.date()
    mark = high_water_mark(spark, st.path("storage_fact"), "Date", today, METERING_LOOKBACK_DAYS)
    through = today - dt.timedelta(days=1)
    rows = raw.storage_extract.filter((F.col("landed_at") <= F.lit(run_at)) & day_range("Date", mark, through))
    names = snapshots.workspaces_snapshot(raw.workspace_extract, upto=run_at)
    batch = facts.storage_fact(rows, names)
    n = store.append_if_nonempty(spark, batch, st.path("storage_fact"), "Date")
    return n, mark, through


def load_usage_fact(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None) -> DataFrame:
    """Append finished days of metered item usage past the stored mark; returns the appended rows."""
    run_at = run_instant(spark, tables_dir, run_at, ("usage_extract",))
    st = Store(spark, store_dir)
    _, mark, through = append_usage(spark, Tables(spark, tables_dir), st, run_at)
    return _appended(st, "usage_fact", schemas.USAGE_FACT, "Date", mark, through)


def load_storage_fact(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None) -> DataFrame:
    """Append finished days of stored gigabytes past the stored mark; returns the appended rows."""
    run_at = run_instant(spark, tables_dir, run_at, ("storage_extract",))
    st = Store(spark, store_dir)
    _, mark, through = append_storage(spark, Tables(spark, tables_dir), st, run_at)
    return _appended(st, "storage_fact", schemas.STORAGE_FACT, "Date", mark, through)


def _billing_window(spark: SparkSession, st: Store, run_at: dt.datetime):
    today = run_at.date()
    mark = high_water_mark(spark, st.path("billing_fact"), "UsageDate", today, BILLING_LOOKBACK_DAYS)
    if mark + dt.timedelta(days=1) > today:
        raise EmptyWindowError(f"billing window after {mark} through {today} is empty")
    return mark, today


def append_billing(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime, subscriptions=None,
                   resource_type: str = facts.CAPACITY_RESOURCE_TYPE):
    """Append billing days [mark + 1, today] from landed lines; fails on an empty window."""
    mark, today = _billing_window(spark, st, run_at)
    lines = facts.capacity_lines(raw.billing_lines.filter(F.col("pulled_at") <= F.lit(run_at)),
                                 resource_type, subscriptions)
    lines = lines.filter((F.col("day") > F.lit(mark)) & (F.col("day") <= F.lit(today)))
    n = store.append_if_nonempty(spark, facts.billing_fact(lines), st.path("billing_fact"), "UsageDate")
    return n, mark, today


def append_billing_from_responses(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime):
    """Append billing days [mark + 1, today] from API response bodies; fails on an empty window.

    Bodies name no subscription, so it is read from each line's resource path; a later
    body replaces all lines of its subscription-days.
    """
    mark, today = _billing_window(spark, st, run_at)
    rows = billing_response_rows(raw.billing_responses.filter(F.col("pulled_at") <= F.lit(run_at)))
    values = [name for name, _ in LINE_VALUES]
    dated = (rows.withColumns({"day": parse_day("UsageDate"), "SubscriptionId": path_segment("ResourceId", SUBSCRIPTION_SEGMENT)})
             .filter((F.col("day") > F.lit(mark)) & (F.col("day") <= F.lit(today))))
    lines = facts.latest_pull(dated).dropDuplicates(values)
    summed = (lines.groupBy(F.col("day").alias("UsageDate"), *schemas.BILLING_KEY[1:])
              .agg(F.sum("PreTaxCost").alias("PreTaxCost"), F.sum("UsageQuantity").alias("UsageQuantity")))
    batch = facts.with_billing_keys(summed)
    n = store.append_if_nonempty(spark, batch, st.path("billing_fact"), "UsageDate")
    return n, mark, today


def load_billing_fact(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None,
                      subscriptions=None) -> DataFrame:
    """Append new billing days of capacity resources past the stored mark; returns the appended rows."""
    run_at = run_instant(spark, tables_dir, run_at, ("billing_lines",))
    st = Store(spark, store_dir)
    _, mark, today = append_billing(spark, Tables(spark, tables_dir), st, run_at, subscriptions)
    return _appended(st, "billing_fact", schemas.BILLING_FACT, "UsageDate", mark, today)


def load_billing_from_responses(spark: SparkSession, tables_dir: str, run_at=None,
                                store_dir: str | None = None) -> DataFrame:
    """As load_billing_fact, with lines taken from raw billing API response bodies."""
    run_at = run_instant(spark, tables_dir, run_at, ("billing_responses",))
    st = Store(spark, store_dir)
    _, mark, today = append_billing_from_responses(spark, Tables(spark, tables_dir), st, run_at)
    return _appended(st, "billing_fact", schemas.BILLING_FACT, "UsageDate", mark, today)


# Jobs ---------------------------------------------------------------------

METERING_TABLES = ("capacities", "workspaces", "usage_fact", "storage_fact")


def run_metering(spark: SparkSession, raw: Tables, st: Store, run_at: dt.datetime, stop_after: str | None = None):
    """Refresh both snapshots, then append usage and storage; one (table, rows, first, last) per table."""
    out = []
    for table in METERING_TABLES:
        if table == "capacities":
            out.append((table, refresh_capacities(spark, raw, st, run_at), None, None))
        elif table == "workspaces":
            out.append((table, refresh_workspaces(spark, raw, st, run_at), None, None))
        else:
            append = append_usage if table == "usage_fact" else append_storage
            n, mark, through = append(spark, raw, st, run_at)
            first = last = None
            if n:
                span = _appended(st, table, schemas.USAGE_FACT if table == "usage_fact" else schemas.STORAGE_FACT,
                                 "Date", mark, through).agg(F.min("Date"), F.max("Date")).first()
                first, last = span[0], span[1]
            out.append((table, n, first, last))
        if stop_after == table:
            break
    return out


LOAD_REPORT = "table_name string, rows_written bigint, first_day date, last_day date"


def load_metering(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None) -> DataFrame:
    """The whole metering load at R: two snapshots replaced, two facts appended from their own marks."""
    run_at = run_instant(spark, tables_dir, run_at, METERING_INPUTS)
    rows = run_metering(spark, Tables(spark, tables_dir), Store(spark, store_dir), run_at)
    return spark.createDataFrame(rows, LOAD_REPORT)


def resume_metering_load(spark: SparkSession, tables_dir: str, first_run_at=None, run_at=None,
                         store_dir: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Metering load at R1 (optionally stopping after a table), then again at R2; the usage fact after.

    By default R2 is the latest landing instant and R1 a week earlier.
    """
    run_at = run_instant(spark, tables_dir, run_at, METERING_INPUTS)
    first_run_at = to_utc(first_run_at) if first_run_at is not None else run_at - dt.timedelta(days=7)
    raw, st = Tables(spark, tables_dir), Store(spark, store_dir)
    run_metering(spark, raw, st, first_run_at, stop_after)
    run_metering(spark, raw, st, run_at)
    return st.read("usage_fact", schemas.USAGE_FACT).select(*schemas.USAGE_FACT.fieldNames())


def resume_billing_load(spark: SparkSession, tables_dir: str, first_run_at=None, run_at=None,
                        store_dir: str | None = None) -> DataFrame:
    """Billing load at R1 from an empty store, then at R2 from the stored mark; the billing fact after.

    An empty second window fails that run only.  By default R2 is the latest
    landing instant and R1 a week earlier.
    """
    run_at = run_instant(spark, tables_dir, run_at, ("billing_lines",))
    first_run_at = to_utc(first_run_at) if first_run_at is not None else run_at - dt.timedelta(days=7)
    raw, st = Tables(spark, tables_dir), Store(spark, store_dir)
    append_billing(spark, raw, st, first_run_at)
    try:
        append_billing(spark, raw, st, run_at)
    except EmptyWindowError:
        pass
    return st.read("billing_fact", schemas.BILLING_FACT).select(*schemas.BILLING_FACT.fieldNames())


def reload_usage_days(spark: SparkSession, tables_dir: str, run_at=None, days=None,
                      store_dir: str | None = None) -> DataFrame:
    """Recompute chosen usage days from every row landed by R and replace only those day partitions.

    Without a store, the fact is first loaded at R.  Without days, the 7
    latest metered days landed by R are reloaded.
    """
    run_at = run_instant(spark, tables_dir, run_at, ("usage_extract",))
    raw, st = Tables(spark, tables_dir), Store(spark, store_dir)
    if store_dir is None:
        append_usage(spark, raw, st, run_at)
    landed = raw.usage_extract.filter(F.col("landed_at") <= F.lit(run_at))
    if days is None:
        recent = (landed.select(F.to_date("Date").alias("d")).distinct()
                  .orderBy(F.col("d").desc()).limit(RELOAD_DAYS).collect())
        days = [r["d"] for r in recent]
    days = sorted(set(days))
    if not days:
        return spark.createDataFrame([], schemas.USAGE_FACT)
    in_days = day_range("Date", days[0] - dt.timedelta(days=1), days[-1]) & F.to_date("Date").isin(days)
    batch = facts.usage_fact(landed.filter(in_days), raw.item_extract)
    store.replace_days(spark, batch, st.path("usage_fact"), "Date", days=days)
    return st.read("usage_fact", schemas.USAGE_FACT).filter(F.col("Date").isin(days)) \
        .select(*schemas.USAGE_FACT.fieldNames())


REFRESH_REPORT = "table_name string, mode string, rows_written bigint"


def daily_refresh(spark: SparkSession, tables_dir: str, run_at=None, store_dir: str | None = None) -> DataFrame:
    """Scheduled refresh at one instant: mapping, meters, calendar, metering, then billing.

    A failed (empty) billing window leaves the earlier tables written and
    reports no billing row.
    """
    run_at = run_instant(spark, tables_dir, run_at, METERING_INPUTS + ("billing_lines",))
    raw, st = Tables(spark, tables_dir), Store(spark, store_dir)
    report = []
    mp = mapping.mapping_table(raw.meter_pages, raw.meter_overrides)
    store.write_snapshot_merge_schema(spark, mp, st.path("mapping"))
    report.append(("mapping", "overwrite", spark.read.parquet(st.path("mapping")).count()))
    meters = mapping.meter_table(spark.read.parquet(st.path("mapping")))
    store.write_snapshot_merge_schema(spark, meters, st.path("meters"))
    report.append(("meters", "overwrite", spark.read.parquet(st.path("meters")).count()))
    store.write_snapshot(calendar(spark), st.path("calendar"), schemas.CALENDAR)
    report.append(("calendar", "overwrite", spark.read.parquet(st.path("calendar")).count()))
    for table, n, _, _ in run_metering(spark, raw, st, run_at):
        report.append((table, "overwrite" if table in ("capacities", "workspaces") else "append", n))
    try:
        n, _, _ = append_billing(spark, raw, st, run_at)
        report.append(("billing_fact", "append", n))
    except EmptyWindowError:
        pass
    return spark.createDataFrame(report, REFRESH_REPORT)
