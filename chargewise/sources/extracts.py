"""Typed access to the raw landing tables of one folder.

Each table is one Parquet file or folder named after it.  Reads declare the
schema, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.sources.store import located


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of a table inside a folder: '<name>.parquet' if present, else '<name>'."""
    base = folder.rstrip("/")
    where, files = located(spark, f"{base}/{name}.parquet")
    return f"{base}/{name}.parquet" if files.exists(where) else f"{base}/{name}"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landing table under its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(spark, folder, name))


class Tables:
    """Lazy, typed handles on the landing tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)


def clean_headers(df: DataFrame, drop_spaces: bool) -> DataFrame:
    """Model-style headers to plain names: 'Table[Column Name]' becomes 'Column Name'.

    The text after the last '[' is kept and ']' dropped; dimension extracts
    also drop spaces ('CapacityName'), fact extracts keep them.
    """
    def clean(name: str) -> str:
        out = name.rsplit("[", 1)[-1].replace("]", "")
        return out.replace(" ", "") if drop_spaces else out
    return df.toDF(*[clean(c) for c in df.columns])


def union_tables(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name; duplicates stay and missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)



def read_exports(spark: SparkSession, paths: Iterable[str], name: str) -> DataFrame:
    """Rows that a metering model exported to several Parquet folders, as landing table `name`.

    Headers such as 'Capacities[Capacity Name]' become the table's own.  Exports of
    different versions stack by column name: a column that an export lacks is
    null there, one that the table lacks is dropped, and values that don't fit their declared type are null.
    """
    schema = schemas.RAW[name]

    def typed(path: str) -> DataFrame:
        df = clean_headers(spark.read.parquet(path), drop_spaces=True)
        # Before stacking: the union of a string and a number column would fail at a string that is no number.
        return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema if f.name in df.columns])

    return union_tables(spark.createDataFrame([], schema), *[typed(path) for path in paths])
