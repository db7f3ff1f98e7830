"""Intermediate tables in the cluster's shared folder, and runs of equal keys within a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chargewise.sources.store import new_store

# Spark then deletes a query's shuffle files when the query ends; a written table needs them no more.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table in a new folder of the shared folder, read back.

    Later steps then start from files that every executor sees, so a lost
    executor repeats only the step it was in.  The folder goes when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{new_store(spark, label)}/rows"
    kept = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, kept)
    return spark.read.schema(df.schema).parquet(path)


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by the key columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
