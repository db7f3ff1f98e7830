"""Dimension snapshots and their history.

The extracts hold one row per entity per snapshot.  The current dimension is
the latest snapshot day; history keeps every change as a validity interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions import composite_key, utc_date


def _bounded(df: DataFrame, ts_col: str, upto) -> DataFrame:
    return df if upto is None else df.filter(F.col(ts_col) <= F.lit(upto))


def latest_day_rows(df: DataFrame, ts_col: str = "extracted_at", upto=None) -> DataFrame:
    """Rows extracted on the latest UTC day among rows extracted by `upto`.

    The latest day is a one-row aggregate joined back, so the plan stays lazy
    and the join is a broadcast of a single row.
    """
    rows = _bounded(df, ts_col, upto).withColumn("_day", utc_date(F.col(ts_col)))
    latest = rows.agg(F.max("_day").alias("_latest"))
    return rows.join(F.broadcast(latest), F.col("_day") == F.col("_latest")).drop("_day", "_latest")


def capacities_snapshot(capacity_extract: DataFrame, upto=None) -> DataFrame:
    """Latest capacity snapshot, all columns but extracted_at; repeated rows stay."""
    return latest_day_rows(capacity_extract, upto=upto).drop("extracted_at")


def workspace_key(capacity: Column | str, workspace: Column | str) -> Column:
    """The capacity-workspace key facts link through."""
    return composite_key(capacity, workspace)


def workspaces_snapshot(workspace_extract: DataFrame, upto=None) -> DataFrame:
    """Latest workspace snapshot plus CapacityWorkspaceKey; repeated rows stay."""
    snap = latest_day_rows(workspace_extract, upto=upto)
    return snap.select(
        "WorkspaceId", "WorkspaceKey", "WorkspaceName", "PremiumCapacityId", "WorkspaceProvisionState",
        workspace_key("PremiumCapacityId", "WorkspaceId").alias("CapacityWorkspaceKey"),
    )


def validity_intervals(df: DataFrame, id_col: str, attrs: list[str], ts_col: str = "extracted_at") -> DataFrame:
    """Maximal runs of consecutive snapshots with equal attributes, per id.

    valid_from is the first snapshot of a run, valid_to the first snapshot of
    the next run (NULL for the last).  Windows are per entity, whose size is
    the number of snapshots.
    """
    # Copies of a snapshot row collapse first (a partial aggregate), so each
    # entity's window holds one row per snapshot however often rows repeat.
    rows = df.select(id_col, ts_col, *attrs).distinct()
    w = Window.partitionBy(id_col).orderBy(ts_col)
    prev = [F.lag(a).over(w) for a in attrs]
    first = F.row_number().over(w) == 1
    changed = first
    for a, p in zip(attrs, prev):
        changed = changed | ~F.col(a).eqNullSafe(p)
    starts = rows.withColumn("_start", changed).filter("_start")
    w2 = Window.partitionBy(id_col).orderBy(ts_col)
    return starts.select(
        id_col, F.col(ts_col).alias("valid_from"), *attrs,
        F.lead(ts_col).over(w2).alias("valid_to"),
    )


def daily_state(df: DataFrame, id_col: str, attrs: list[str], ts_col: str = "extracted_at") -> DataFrame:
    """id, attrs, first_day and last_day: what held for each id on each UTC day.

    A day's state is the latest row extracted by its end; days before the first
    extract take the earliest one, and the last row holds on.  An id's ranges don't overlap,
    so a join on the id with the day between them finds one row.
    """
    days = df.groupBy(id_col, utc_date(ts_col).alias("_day")).agg(F.max_by(F.struct(*attrs), ts_col).alias("_state"))
    w = Window.partitionBy(id_col).orderBy("_day")
    return days.select(
        id_col, *[F.col(f"_state.{a}").alias(a) for a in attrs],
        F.when(F.lag("_day").over(w).isNotNull(), F.col("_day")).otherwise(F.lit("0001-01-01").cast("date")).alias("first_day"),
        F.coalesce(F.date_sub(F.lead("_day").over(w), 1), F.lit("9999-12-31").cast("date")).alias("last_day"))


def consecutive_changes(df: DataFrame, id_col: str, attr: str, ts_col: str = "extracted_at") -> DataFrame:
    """Pairs of consecutive snapshots of one id whose attribute differs (NULL is a value)."""
    w = Window.partitionBy(id_col).orderBy(ts_col)
    with_prev = df.distinct().select(
        "*", F.lag(attr).over(w).alias("_prev"), F.lag(ts_col).over(w).alias("_prev_ts"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.filter((F.col("_n") > 1) & ~F.col(attr).eqNullSafe(F.col("_prev")))
