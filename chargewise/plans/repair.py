"""Stored facts brought up to date where late rows or restated bills changed a day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.operators import facts, snapshots
from chargewise.plans.loads import Store, day_range, run_instant, to_utc
from chargewise.sources import store
from chargewise.sources.extracts import Tables

REPAIR_DAYS = 30
REPAIR_REPORT = "fact string, day date, rows_before bigint, rows_after bigint, value_before double, value_after double"


@dataclass
class DailyFact:
    """A stored fact, the raw rows it is built from, and how days and arrivals are found in them.

    build gets the rows and how many days they span; dealt says that its result comes dealt by day.
    """

    name: str
    schema: object
    day_col: str
    value: str
    rows: DataFrame
    arrived: str
    day: Column
    build: Callable[[DataFrame, int], DataFrame]
    within: Callable[[dt.date, dt.date], Column]
    dealt: bool = False


def daily_facts(raw: Tables) -> list[DailyFact]:
    """Usage, storage and billing; items and workspace names are the latest ones."""
    names = snapshots.workspaces_snapshot(raw.workspace_extract)

    def metered(first: dt.date, last: dt.date) -> Column:
        return day_range("Date", first - dt.timedelta(days=1), last)

    return [
        DailyFact("usage", schemas.USAGE_FACT, "Date", "sum_CU", raw.usage_extract, "landed_at", F.to_date("Date"),
                  lambda rows, days: facts.usage_fact(rows, raw.item_extract, days), metered, dealt=True),
        DailyFact("storage", schemas.STORAGE_FACT, "Date", "StaticStorageInGb", raw.storage_extract, "landed_at", F.to_date("Date"),
                  lambda rows, days: facts.storage_fact(rows, names), metered),
        DailyFact("billing", schemas.BILLING_FACT, "UsageDate", "PreTaxCost", facts.capacity_lines(raw.billing_lines), "pulled_at", F.col("day"),
                  lambda rows, days: facts.billing_fact(rows), lambda first, last: F.col("day").between(first, last)),
    ]


def repair_changed_days(spark: SparkSession, tables_dir: str, since=None, run_at=None, store_dir: str | None = None) -> DataFrame:
    """Rewrite the days of the three stored facts whose input arrived after `since` and by `run_at`.

    A fact that isn't stored yet is first built from what had arrived by `since`.  Touched days are
    replaced whole from all rows that arrived by `run_at`, other days' files stay as they are, and a repeated
    run changes nothing.  Returns rows and value of each touched day before and after; a
    day touched only by repeats has equal ones.  By default `run_at` is the latest
    arrival and `since` 30 days before it.
    """
    run_at = run_instant(spark, tables_dir, run_at, ("usage_extract", "storage_extract", "billing_lines"))
    since = to_utc(since) if since is not None else run_at - dt.timedelta(days=REPAIR_DAYS)
    st, report = Store(spark, store_dir), []
    for fact in daily_facts(Tables(spark, tables_dir)):
        path, arrived = st.path(f"{fact.name}_fact"), F.col(fact.arrived)
        if store.latest_day(spark, path, fact.day_col) is None:
            earlier = fact.rows.filter(arrived <= F.lit(since))
            held = earlier.select(fact.day).distinct().count() if fact.dealt else 0
            store.append_fact(spark, fact.build(earlier, max(held, 1)), path, fact.day_col, dealt=fact.dealt)
        new = fact.rows.filter((arrived > F.lit(since)) & (arrived <= F.lit(run_at)))
        # Only days reach the driver, never rows.
        days = sorted(r[0] for r in new.select(fact.day).distinct().collect())
        if not days:
            continue

        def sums() -> dict[dt.date, tuple[int, float]]:
            held = st.read(f"{fact.name}_fact", fact.schema).filter(F.col(fact.day_col).isin(days))
            return {r[0]: (r[1], r[2]) for r in held.groupBy(fact.day_col).agg(
                F.count(F.lit(1)), F.coalesce(F.sum(fact.value), F.lit(0.0))).collect()}

        before = sums()
        current = fact.rows.filter((arrived <= F.lit(run_at)) & fact.within(days[0], days[-1]) & fact.day.isin(days))
        store.replace_days(spark, fact.build(current, len(days)), path, fact.day_col, days=days, dealt=fact.dealt)
        after = sums()
        for day in days:
            (rows_before, value_before), (rows_after, value_after) = (found.get(day, (0, 0.0)) for found in (before, after))
            report.append((fact.name, day, rows_before, rows_after, value_before, value_after))
    return spark.createDataFrame(report, REPAIR_REPORT)
