"""Dimension history queries over the snapshot extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.operators.snapshots import consecutive_changes, latest_day_rows, validity_intervals
from chargewise.sources import store
from chargewise.sources.extracts import Tables

WORKSPACE_ATTRS = ["WorkspaceKey", "WorkspaceName", "PremiumCapacityId", "WorkspaceProvisionState"]
CAPACITY_ATTRS = ["CapacityName", "sku", "state", "region"]


def workspace_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces whose capacity differs between consecutive snapshots."""
    w = Tables(spark, tables_dir).workspace_extract
    moves = consecutive_changes(w, "WorkspaceId", "PremiumCapacityId")
    return moves.select("WorkspaceId", F.col("_prev_ts").alias("last_seen_before"),
                        F.col("extracted_at").alias("first_seen_after"),
                        F.col("_prev").alias("from_capacity"), F.col("PremiumCapacityId").alias("to_capacity"),
                        "WorkspaceName")


def workspace_history_table(workspace_extract: DataFrame) -> DataFrame:
    """Validity intervals of each workspace's attributes, flagged when present in the latest snapshot."""
    hist = validity_intervals(workspace_extract, "WorkspaceId", WORKSPACE_ATTRS)
    latest = latest_day_rows(workspace_extract).select("WorkspaceId").distinct().withColumn("_in", F.lit(True))
    return hist.join(latest, "WorkspaceId", "left").select(
        "WorkspaceId", "valid_from", *WORKSPACE_ATTRS, "valid_to",
        F.coalesce("_in", F.lit(False)).alias("in_latest"))


def workspace_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Workspace history as validity intervals, written whole to a history table and read back."""
    hist = workspace_history_table(Tables(spark, tables_dir).workspace_extract)
    path = history_path or f"{store.new_store(spark, 'history')}/workspace_history"
    store.write_snapshot_replace_schema(hist, path)
    return spark.read.parquet(path)


def capacity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity history as validity intervals: renames, SKU, state and region changes."""
    c = Tables(spark, tables_dir).capacity_extract
    hist = validity_intervals(c, "capacityId", CAPACITY_ATTRS)
    return hist.select("capacityId", "valid_from", *CAPACITY_ATTRS, "valid_to")
