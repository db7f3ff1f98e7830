"""Mapping queries: page tables, scraped rows, the mapping and meter tables, conflicts, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions import normalize_key
from chargewise.operators.mapping import latest_fetches, mapping_table, meter_table, promote_header
from chargewise.operators.graph import connected_components, one_edit_links
from chargewise.plans.model import Model
from chargewise.sources import store
from chargewise.sources.html_tables import html_table_rows

PREVIEW_ROWS = 1000


def page_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every HTML table on every fetched page, as cell texts."""
    return html_table_rows(Model(spark, tables_dir).raw.meter_pages)


def scraped_mapping_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation and meter columns of each table of the latest page fetches, by header name."""
    pages = latest_fetches(Model(spark, tables_dir).raw.meter_pages)
    return promote_header(html_table_rows(pages))


def build_mapping(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The operation-to-meter mapping with overrides winning.

    The mapping is written once, merging schemas, and the meter table is derived
    from what was written.  Both lie in store_dir, by default a folder of this run.
    """
    raw, root = Model(spark, tables_dir).raw, store_dir or store.new_store(spark, "model")
    store.write_snapshot_merge_schema(spark, mapping_table(raw.meter_pages, raw.meter_overrides), f"{root}/mapping")
    written = spark.read.parquet(f"{root}/mapping")
    store.write_snapshot_merge_schema(spark, meter_table(written), f"{root}/meters")
    return written


def build_meters(spark: SparkSession, tables_dir: str, meters_path: str | None = None) -> DataFrame:
    """Distinct cleaned and display meter names of the finished mapping; replaces the meter table."""
    m = Model(spark, tables_dir)
    path = meters_path or f"{store.new_store(spark, 'model')}/meters"
    store.write_snapshot_merge_schema(spark, m.meters, path)
    return spark.read.parquet(path)


def preview_meters(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A bounded, unordered preview of the meter table."""
    return store.preview(Model(spark, tables_dir).meters, n)


def mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned operation keys with several spellings or several meters."""
    mp = Model(spark, tables_dir).mapping.filter(F.col("operation_cleaned").isNotNull())
    per = mp.groupBy("operation_cleaned").agg(
        F.sort_array(F.collect_set("operation")).alias("spellings"),
        F.sort_array(F.collect_set("billing_meter_cleaned")).alias("meters"))
    return per.filter((F.size("spellings") > 1) | (F.size("meters") > 1)).select(
        "operation_cleaned", "spellings", "meters", (F.size("meters") > 1).alias("conflicting"))


def _mapped_keys(m: Model) -> DataFrame:
    return (m.mapping.select(F.col("operation_cleaned").alias("key")).filter(F.col("key").isNotNull())
            .distinct().withColumn("mapped", F.lit(True)))


def operation_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw usage spellings per cleaned key, with row counts and whether the key is mapped.

    Spellings are counted first, so the per-key array is built from distinct
    spellings rather than from raw rows.
    """
    m = Model(spark, tables_dir)
    u = m.raw.usage_extract.filter(F.col("OperationName").isNotNull())
    spellings = u.groupBy("OperationName").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("key", normalize_key("OperationName"))
    per = spellings.groupBy("key").agg(F.sort_array(F.collect_list("OperationName")).alias("spellings"),
                                       F.sum("n").alias("rows"))
    return per.join(_mapped_keys(m), "key", "left").select(
        F.col("key").alias("operation_cleaned"), "spellings", "rows",
        F.coalesce("mapped", F.lit(False)).alias("mapped"))


def operation_spelling_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of cleaned operation keys one edit apart."""
    m = Model(spark, tables_dir)
    usage_keys = (m.raw.usage_extract.select(normalize_key("OperationName").alias("key"))
                  .filter(F.col("key").isNotNull() & (F.col("key") != "")).distinct())
    mapped = _mapped_keys(m)
    nodes = usage_keys.unionByName(mapped.select("key")).distinct()
    comp = connected_components(nodes, one_edit_links(nodes), spark)
    size = comp.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "cluster").join(mapped, "key", "left").select(
        "key", "cluster", "size", F.coalesce("mapped", F.lit(False)).alias("mapped"))
