"""Continuous ingest of landing tables into day-partitioned facts.

Each stream reads a landing table's Parquet files as they arrive.  Usage and storage
rows count once however often they arrive: Spark's streaming state remembers
them, so a micro-batch (foreachBatch) holds new rows only.  Their sums are added
to the stored sums of the days they belong to, and no earlier raw row is read
again.  Bills are restated, not added to: a later pull replaces its
subscription-day among the standing lines.

A day notes the micro-batch that changed it last.  One replayed after a failure
leaves finished days alone, so it gives the same tables; progress lives in the stream's
checkpoint under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise import schemas
from chargewise.functions import parse_day
from chargewise.operators import facts, pricing, rates, snapshots
from chargewise.plans.model import Model
from chargewise.sources import store
from chargewise.sources.extracts import Tables, table_path


def source_path(spark: SparkSession, path: str) -> str:
    """A file-stream source for a landing table: its folder, or a glob naming a single file."""
    where, files = store.located(spark, path)
    if files.exists(where) and files.getFileStatus(where).isFile():
        folder, _, name = path.rpartition("/")
        return f"{folder}/[{name[:1]}]{name[1:]}"
    return path


def file_stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, table_path(spark, tables_dir, table)))


def _days(df: DataFrame, col: str) -> list:
    """The distinct days of a micro-batch (one value per day, never per row)."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]


# The rows that a stream remembers grow with its input, so they are kept on disk rather than in the executors' heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _run(query_df: DataFrame, handler, checkpoint: str):
    """Run a stream to the end of its available input.  It takes the settings for its state along when it starts; the session's own win."""
    conf = query_df.sparkSession.conf
    added = {k: v for k, v in STATE_ON_DISK.items() if conf.get(k, None) is None}
    for key, value in added.items():
        conf.set(key, value)
    try:
        q = (query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        for key in added:
            conf.unset(key)
    q.awaitTermination()


class FactStream:
    """Paths of one streaming ingest: the batch's sums, standing lines, fact, quarantine and checkpoint."""

    def __init__(self, spark: SparkSession, root: str | None, name: str):
        self.spark = spark
        self.root = root or store.new_store(spark, f"stream-{name}")
        self.changes = f"{self.root}/{name}_changes"
        self.standing = f"{self.root}/{name}_standing"
        self.fact = f"{self.root}/{name}_fact"
        self.quarantine = f"{self.root}/{name}_quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"


def add_to_days(spark: SparkSession, fs: FactStream, new: DataFrame, schema, sums: list[str], epoch_id: int) -> list:
    """Add a micro-batch's rows to the stored fact of their days; returns those days.

    new has the fact's columns; rows of one key add up.  It is written first, so the batch is computed once.
    """
    new.write.mode("overwrite").parquet(fs.changes)
    new = spark.read.schema(new.schema).parquet(fs.changes)
    days = _days(new, "Date")
    stored = store.read_table(spark, fs.fact, T.StructType([*schema.fields, T.StructField("epoch", T.LongType())]))
    if not days:
        return days
    rows = new
    if stored is not None:
        stored = stored.filter(F.col("Date").isin(days))
        finished = _days(stored.filter(F.col("epoch") == epoch_id), "Date")
        rows = stored.drop("epoch").unionByName(new).filter(~F.col("Date").isin(finished))
    added = store.summed_by_day(rows, sums, "Date", len(days)).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    store.replace_days(spark, added, fs.fact, "Date", check_schema=False, dealt=True)
    return days


# Usage --------------------------------------------------------------------

def usage_batch_handler(spark: SparkSession, fs: FactStream, items: DataFrame, on_days=None):
    """Handles micro-batches of distinct metering windows that no earlier batch held."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = facts.distinct_item_days(batch, items).select(*schemas.USAGE_FACT.fieldNames())
        days = add_to_days(spark, fs, new, schemas.USAGE_FACT, ["sum_CU", "sum_duration"], epoch_id)
        if on_days is not None:
            on_days(days)
    return handle


def ingest_usage(spark: SparkSession, stream: DataFrame, items: DataFrame, root: str | None = None) -> FactStream:
    """Run the usage stream to the end of its available input; returns the table paths."""
    fs = FactStream(spark, root, "usage")
    _run(stream.select(*schemas.USAGE_WINDOW).dropDuplicates(), usage_batch_handler(spark, fs, items), fs.checkpoint)
    return fs


def stream_usage_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the usage extract as a stream; the final usage fact."""
    raw = Tables(spark, tables_dir)
    src = file_stream(spark, tables_dir, "usage_extract", max_files_per_trigger)
    fs = ingest_usage(spark, src, raw.item_extract, store_dir)
    return store.read_or_empty(spark, fs.fact, schemas.USAGE_FACT)


# Storage ------------------------------------------------------------------

STORAGE_ROW = [c for c in schemas.STORAGE_EXTRACT.fieldNames() if c != "landed_at"]


def storage_batch_handler(spark: SparkSession, fs: FactStream, workspaces: DataFrame):
    """Handles micro-batches of storage rows that no earlier batch held."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        add_to_days(spark, fs, facts.storage_fact(batch, workspaces), schemas.STORAGE_FACT,
                    ["UtilizationInGb", "StaticStorageInGb"], epoch_id)
    return handle


def stream_storage_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the storage extract as a stream; the final storage fact."""
    raw = Tables(spark, tables_dir)
    fs = FactStream(spark, store_dir, "storage")
    names = snapshots.workspaces_snapshot(raw.workspace_extract)
    rows = file_stream(spark, tables_dir, "storage_extract", max_files_per_trigger).select(*STORAGE_ROW).dropDuplicates()
    _run(rows, storage_batch_handler(spark, fs, names), fs.checkpoint)
    return store.read_or_empty(spark, fs.fact, schemas.STORAGE_FACT)


# Billing ------------------------------------------------------------------

BILLING_ROW = schemas.BILLING_LINES.fieldNames()
STANDING_LINES = T.StructType([*schemas.BILLING_LINES.fields, T.StructField("day", T.DateType())])


def billing_batch_handler(spark: SparkSession, fs: FactStream, on_days=None):
    """Handles micro-batches of billing lines: they join the standing lines of their days, of which each latest pull stays."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        typed = batch.select(*BILLING_ROW).withColumn("day", parse_day("UsageDate"))
        bad = typed.filter(F.col("day").isNull()).drop("day")
        good = facts.capacity_lines(typed.drop("day"))
        days = _days(good, "day")
        if not bad.isEmpty():
            bad.write.mode("overwrite").parquet(f"{fs.quarantine}/batch={epoch_id}")
        if not days:
            return
        standing = store.read_table(spark, fs.standing, STANDING_LINES)
        lines = good if standing is None else good.unionByName(standing.filter(F.col("day").isin(days)))
        store.replace_days(spark, facts.latest_pull(lines).dropDuplicates(BILLING_ROW), fs.standing, "day", check_schema=False)
        lines = store.read_table(spark, fs.standing, STANDING_LINES).filter(F.col("day").isin(days))
        store.replace_days(spark, facts.billing_fact(lines), fs.fact, "UsageDate", check_schema=False)
        if on_days is not None:
            on_days(days)
    return handle


def stream_billing_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest billing lines as a stream; a later pull replaces its subscription-day.  The final billing fact."""
    fs = FactStream(spark, store_dir, "billing")
    _run(file_stream(spark, tables_dir, "billing_lines", max_files_per_trigger),
         billing_batch_handler(spark, fs), fs.checkpoint)
    return store.read_or_empty(spark, fs.fact, schemas.BILLING_FACT)


# Cost ---------------------------------------------------------------------

COST_BY_DAY = "Date date, CapacityName string, Year int, Month int, compute_cost double"


def stream_cost_updates(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily compute cost per capacity kept current while usage and billing both stream in.

    Each landing table is a stream with its own progress: usage that has landed is
    taken in first, then bills, and either reprices the days that it changes.  The stored
    usage fact is the state of usage still waiting for its rate.
    """
    raw = Tables(spark, tables_dir)
    root = store_dir or store.new_store(spark, "stream-cost")
    usage_fs, billing_fs = FactStream(spark, root, "usage"), FactStream(spark, root, "billing")
    cost_path = f"{root}/compute_cost_by_day"
    # Static dimensions: the snapshot links and the mapping, written once as a table.
    model = Model(spark, tables_dir)
    links, meters = model.capacity_links, model.meter_links

    def reprice(days: list) -> None:
        usage = store.read_table(spark, usage_fs.fact, schemas.USAGE_FACT)
        billing = store.read_table(spark, billing_fs.fact, schemas.BILLING_FACT)
        if usage is None or billing is None or not days:
            return
        u = usage.filter(F.col("Date").isin(days))
        r = rates.daily_rates(billing.filter(F.col("UsageDate").isin(days)))
        contrib = pricing.price(pricing.link(u, "sum_CU", links, meters), r, "rate_rounded",
                                pricing.SECONDS_PER_HOUR)
        daily = pricing.with_month(pricing.total(contrib, ["Date", "CapacityName"], "compute_cost"))
        # One marker row (no capacity) per repriced day, so a day whose cost
        # vanished is still rewritten instead of keeping its old partition.
        markers = spark.createDataFrame([(d,) for d in days], "Date date").select(
            F.lit(None).cast("string").alias("CapacityName"), F.lit(None).cast("int").alias("Year"),
            F.lit(None).cast("int").alias("Month"), F.lit(None).cast("double").alias("compute_cost"), "Date")
        rows = daily.select("CapacityName", "Year", "Month", "compute_cost", "Date").unionByName(markers)
        store.replace_days(spark, rows, cost_path, "Date", check_schema=False)

    usage = file_stream(spark, tables_dir, "usage_extract", max_files_per_trigger).select(*schemas.USAGE_WINDOW).dropDuplicates()
    _run(usage, usage_batch_handler(spark, usage_fs, raw.item_extract, on_days=reprice), f"{root}/_usage_checkpoint")
    _run(file_stream(spark, tables_dir, "billing_lines", max_files_per_trigger),
         billing_batch_handler(spark, billing_fs, on_days=reprice), f"{root}/_billing_checkpoint")
    return (store.read_or_empty(spark, cost_path, spark.createDataFrame([], COST_BY_DAY).schema)
            .filter(F.col("CapacityName").isNotNull())
            .select("Date", "CapacityName", "Year", "Month", "compute_cost"))


# Windowed totals -----------------------------------------------------------

DAY_WATERMARK = "2 days"


def daily_capacity_cu_stream(usage: DataFrame, items: DataFrame, watermark: str = DAY_WATERMARK) -> DataFrame:
    """Streaming CU per capacity and day, closed once the watermark passes the day.

    The watermark trails the latest metered time by `watermark`.  A day is
    emitted in the micro-batch after the watermark passes its end; rows for
    it arriving after that are dropped (Spark filters late rows against the
    previous batch's watermark).  Metering windows repeated within the
    watermark count once, so state stays bounded by the watermark.
    """
    timed = usage.withColumn("event_time", F.col("Date").cast("timestamp")).withWatermark("event_time", watermark)
    unique = timed.dropDuplicatesWithinWatermark(schemas.USAGE_WINDOW)
    joined = unique.join(items.select("ItemId", "capacityId"), "ItemId")
    return (joined.groupBy(F.window("event_time", "1 day"), "capacityId")
            .agg(F.sum("sum_CU").alias("cu_seconds"), F.count(F.lit(1)).alias("rows"))
            .select(F.to_date(F.col("window.start")).alias("Date"), "capacityId", "cu_seconds", "rows"))


def stream_daily_capacity_cu(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed daily CU totals per capacity from the usage stream, appended to a Parquet sink."""
    raw = Tables(spark, tables_dir)
    root = store_dir or store.new_store(spark, "stream-capacity-cu")
    out = f"{root}/daily_capacity_cu"
    src = file_stream(spark, tables_dir, "usage_extract", max_files_per_trigger)
    agg = daily_capacity_cu_stream(src, raw.item_extract)
    q = (agg.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("Date date, capacityId string, cu_seconds double, rows bigint").parquet(out)
