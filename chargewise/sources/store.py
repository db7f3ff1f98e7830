"""Stored model tables: reads, snapshot overwrites, fact appends, upserts.

Tables are Parquet folders.  Facts are partitioned by their day column, so a
day filter prunes partitions and a reload can replace single days.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marks a day whose only file has no rows.
EMPTIED = "_EMPTIED"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return configured.rstrip("/")


def located(spark: SparkSession, path: str):
    """The path as Spark's readers see it, and the file system, local or remote, that holds it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_store(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, owned by this run and removed when the session's JVM ends."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    folder, files = located(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written as a table of this run: plans that read them several times don't compute them again."""
    path = f"{new_store(spark, 'kept')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Scan a stored table by path; None when it is missing.

    With a schema, no file is opened to plan the scan.  Without one, Parquet footers are
    merged, so columns added by later appends read as NULL for older rows, and a
    table without files is missing too.
    """
    where, files = located(spark, path)
    if not files.exists(where):
        return None
    try:
        return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored table under its declared schema, or an empty frame of that schema."""
    df = read_table(spark, path, schema)
    return spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())


def latest_day(spark: SparkSession, path: str, day_col: str) -> dt.date | None:
    """The latest day with rows in a day-partitioned table, from folder and file names alone; None without any."""
    folder, files = located(spark, path)
    if not files.exists(folder):
        return None
    days = {name.partition("=")[2]: entry.getPath() for entry in files.listStatus(folder)
            if (name := entry.getPath().getName()).startswith(f"{day_col}=") and not name.endswith("__HIVE_DEFAULT_PARTITION__")}
    for day in sorted(days, reverse=True):
        names = [f.getPath().getName() for f in files.listStatus(days[day])]
        filled = sum(not n.startswith(("_", ".")) for n in names)
        if filled > (EMPTIED in names):
            return dt.date.fromisoformat(day)
    return None


def _check_schema(df: DataFrame, schema: T.StructType) -> None:
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise ValueError(f"schema mismatch: got {got}, expected {want}")


def write_snapshot(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace all rows; the table keeps its declared schema."""
    _check_schema(df, schema)
    df.write.mode("overwrite").parquet(path)


def write_snapshot_replace_schema(df: DataFrame, path: str) -> None:
    """Replace rows and schema."""
    df.write.mode("overwrite").parquet(path)


def write_snapshot_merge_schema(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace rows; columns of the old table that the new rows lack stay, as NULL.

    Returns the frame that was written.  The new rows must not be computed
    from the table being replaced.
    """
    old = read_table(spark, path)
    out = df
    if old is not None:
        out = df.unionByName(spark.createDataFrame([], old.schema), allowMissingColumns=True)
    out.write.mode("overwrite").parquet(path)
    return out


def _check_append(spark: SparkSession, df: DataFrame, path: str) -> None:
    old = read_table(spark, path)
    if old is None:
        return
    old_types = {f.name: f.dataType for f in old.schema.fields}
    for f in df.schema.fields:
        if f.name in old_types and old_types[f.name] != f.dataType:
            raise ValueError(f"column {f.name} changes type from {old_types[f.name]} to {f.dataType}")


def by_day(df: DataFrame, day_col: str) -> DataFrame:
    """Rows grouped by day for a day-partitioned write.

    The rebalance hint lets adaptive execution split a heavy day over several
    tasks and merge light ones, so each day gets a few well-sized files
    instead of one file per task.
    """
    return df.hint("rebalance", day_col)


def summed_by_day(df: DataFrame, sums: list[str], day_col: str, days: int) -> DataFrame:
    """`sums` added up per key, all other columns, with rows dealt by day for a day-partitioned write.

    One shuffle serves the sums and the write.  Each day is cut into shares of its keys, so that `days` days
    make about four shares a task: heavy days spread over tasks, and a day gets a few files.
    """
    keys = [c for c in df.columns if c not in sums]
    shares = math.ceil(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / max(days, 1))
    dealt = df.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(shares))).repartition(day_col, "_share")
    return dealt.groupBy(*keys, "_share").agg(*[F.sum(c).alias(c) for c in sums]).drop("_share")


def append_fact(spark: SparkSession, df: DataFrame, path: str, day_col: str, check_schema: bool = True,
                dealt: bool = False) -> None:
    """Append rows partitioned by day; added columns are allowed, changed types are not.

    check_schema=False skips reading the existing footers, for tables whose
    schema this library alone writes (streaming state written every batch).
    dealt=True takes rows that are dealt by day already.
    """
    if check_schema:
        _check_append(spark, df, path)
    (df if dealt else by_day(df, day_col)).write.mode("append").partitionBy(day_col).parquet(path)


def append_if_nonempty(spark: SparkSession, df: DataFrame, path: str, day_col: str) -> int:
    """Append the batch and return its number of rows, counted while they are written; an empty batch adds no file."""
    _check_append(spark, df, path)
    written = Observation()
    (by_day(df, day_col).observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").partitionBy(day_col).parquet(path))
    return written.get.get("rows") or 0


def replace_days(spark: SparkSession, df: DataFrame, path: str, day_col: str, check_schema: bool = True,
                 days=(), dealt: bool = False) -> None:
    """Overwrite the day partitions present in df and those listed in days; other days stay.

    A listed day without rows ends up as a partition without rows, marked as such.
    The days written are noted while rows are written, one value a day.
    dealt=True takes rows that are dealt by day already.
    """
    if check_schema:
        _check_append(spark, df, path)
    written = Observation()
    ((df if dealt else by_day(df, day_col)).observe(written, F.collect_set(day_col).alias("days")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))
    if days:
        nothing = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != day_col]))
        for day in sorted(set(days) - set(written.get.get("days") or [])):
            nothing.write.mode("overwrite").parquet(f"{path}/{day_col}={day}")
            mark, files = located(spark, f"{path}/{day_col}={day}/{EMPTIED}")
            files.create(mark, True).close()


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows win on key: matching target rows are replaced in full.

    Unmatched source rows are all added, also several with one key; NULL keys never
    match.  Several source rows for one target row are rejected.
    """
    dupes = source.groupBy(key).count().filter("count > 1").join(target, key, "left_semi")
    if not dupes.isEmpty():
        bad = [r[key] for r in dupes.limit(5).collect()]
        raise ValueError(f"source holds several rows for key {key} = {bad}")
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    matched = target.join(s, target[key] == s[f"_s_{key}"], "left")
    replaced = matched.select(*[
        F.when(F.col(f"_s_{key}").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
        for c in cols
    ])
    added = source.join(target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return replaced.unionByName(added.select(*cols))


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """At most n rows, in no particular order."""
    return df.limit(n)
