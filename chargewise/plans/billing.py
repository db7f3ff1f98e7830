"""Billing queries: the billing fact, rates, restatements and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.functions import parse_day, path_segment
from chargewise.operators import facts, pricing
from chargewise.operators.snapshots import latest_day_rows
from chargewise.plans.model import Model
from chargewise.sources import store
from chargewise.sources.responses import billing_response_rows as parse_responses

# Copies of one row that are made from one array.
COPIES_AT_ONCE = 10_000


def daily_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete billing fact of capacity resources; each subscription-day's latest pull wins."""
    return Model(spark, tables_dir).billing


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest line rate per billing day, capacity name and cleaned meter, plus its 4-digit rounding."""
    return Model(spark, tables_dir).rates


def billing_response_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every billing API response body."""
    return parse_responses(Model(spark, tables_dir).raw.billing_responses)


def billing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription-days pulled more than once, with first and standing cost."""
    lines = Model(spark, tables_dir).raw.billing_lines
    valid = lines.withColumn("day", parse_day("UsageDate")).filter(F.col("day").isNotNull())
    per_pull = (valid.dropDuplicates(schemas.BILLING_LINES.fieldNames())
                .groupBy("SubscriptionId", "day", "pulled_at").agg(F.sum("PreTaxCost").alias("cost")))
    pulls = per_pull.groupBy("SubscriptionId", "day").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.min("pulled_at").alias("first_pulled_at"), F.max("pulled_at").alias("last_pulled_at"),
        F.min_by("cost", "pulled_at").alias("first_cost"), F.max_by("cost", "pulled_at").alias("last_cost"))
    return pulls.filter(F.col("pulls") > 1).select(
        "SubscriptionId", F.col("day").alias("UsageDate"), "pulls", "first_pulled_at", "last_pulled_at",
        "first_cost", "last_cost", (F.col("last_cost") - F.col("first_cost")).alias("change"))


def billing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill per capacity name, meter, month and currency, flagging unknown capacity names."""
    m = Model(spark, tables_dir)
    b = pricing.with_month(m.billing, "UsageDate")
    by = ["ResourceName", "Meter_cleaned", "Year", "Month", "Currency"]
    summed = b.groupBy(*by).agg(F.sum("PreTaxCost").alias("cost"), F.sum("UsageQuantity").alias("quantity"),
                                F.count(F.lit(1)).alias("lines"))
    known = m.capacities.select(F.col("CapacityName").alias("ResourceName")).distinct() \
        .withColumn("capacity_known", F.lit(True))
    return summed.join(known, "ResourceName", "left").select(
        *by, "cost", "quantity", "lines", F.coalesce("capacity_known", F.lit(False)).alias("capacity_known"))


def counted_copies(rows: DataFrame, group: list[str], order: list[str] | None = None) -> DataFrame:
    """Distinct rows with `_copies`, how often each occurs, and `_first`, whether one of them leads its group.

    A group holds the rows equal in `group` (NULLs equal); its first distinct row by
    `order` leads.  Tasks count their own copies before the shuffle, so a group is ranked on
    its distinct rows only, however often each occurs.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if set(group) == set(rows.columns):
        return distinct.withColumn("_first", F.lit(True))
    ranked = Window.partitionBy(*group).orderBy(*(order or []), *[c for c in rows.columns if c not in [*group, *(order or [])]])
    return distinct.withColumn("_first", F.row_number().over(ranked) == 1)


def with_repeats(checked: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with their `_reason`, each as often as it occurs; all but a group's first otherwise passing row repeat it.

    Copies are made in blocks.  Those of rows with more than one block are dealt over all tasks
    first; the number of tasks is given, since Spark would merge tasks by the few bytes that blocks
    have before.  Other rows stay where they are.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("long")))
    tasks = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = F.col("_copies") > COPIES_AT_ONCE
    dealt = checked.filter(many).withColumn("_start", start).repartition(tasks, *cols, "_start")
    blocks = checked.filter(~many).withColumn("_start", F.lit(0).cast("long")).unionByName(dealt)
    copies = F.least(F.lit(COPIES_AT_ONCE), F.col("_copies") - F.col("_start"))
    kept = F.when(F.col("_reason").isNull() & F.col("_first") & (F.col("_start") == 0), 1).otherwise(0)
    reasons = F.concat(F.array_repeat(F.lit(None).cast("string"), kept),
                       F.array_repeat(F.coalesce("_reason", F.lit("repeat")), (copies - kept).cast("int")))
    return blocks.select(*cols, F.explode(reasons).alias("_reason"))


def billing_line_checks(lines: DataFrame, capacity_extract: DataFrame) -> DataFrame:
    """Every billing line with the first check it fails (`_reason`, NULL when it passes)."""
    raw = schemas.BILLING_LINES.fieldNames()
    tagged = counted_copies(lines.select(*raw), raw)
    latest = lines.groupBy("SubscriptionId", "UsageDate").agg(F.max("pulled_at").alias("_latest"))
    names = capacity_extract.select(F.col("CapacityName").alias("_name")).distinct() \
        .withColumn("_known", F.lit(True))
    g = (tagged.join(latest, ["SubscriptionId", "UsageDate"], "left")
         .withColumn("_name", path_segment("ResourceId", facts.RESOURCE_NAME_SEGMENT))
         .join(names, "_name", "left"))
    reason = (F.when(parse_day("UsageDate").isNull(), "bad_date")
              .when(F.lower("ResourceType") != F.lit(facts.CAPACITY_RESOURCE_TYPE), "foreign_type")
              .when(F.col("_name").isNull(), "no_resource_name")
              .when(F.col("_known").isNull(), "unknown_capacity")
              .when(F.col("UsageQuantity") == 0, "zero_quantity")
              .when(F.col("pulled_at") < F.col("_latest"), "superseded"))
    return with_repeats(g.withColumn("_reason", reason), raw)


def split_by_reason(checked: DataFrame, cols: list[str]):
    """(rows with their reason, passing rows) of rows carrying `_reason`."""
    quarantined = checked.filter(F.col("_reason").isNotNull()).select(*cols, F.col("_reason").alias("reason"))
    passed = checked.filter(F.col("_reason").isNull()).select(*cols)
    return quarantined, passed


def write_split(checked: DataFrame, cols: list[str], path: str) -> DataFrame:
    """Write failing rows to path and passing rows to path + '_passed'; the failing rows, read back."""
    spark = checked.sparkSession
    whole = f"{store.new_store(spark, 'checked')}/rows"
    checked.write.parquet(whole)
    quarantined, passed = split_by_reason(spark.read.schema(checked.schema).parquet(whole), cols)
    quarantined.write.mode("overwrite").parquet(path)
    passed.write.mode("overwrite").parquet(f"{path}_passed")
    return spark.read.schema(quarantined.schema).parquet(path)


def validate_billing_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Billing lines that cannot be priced or would be counted wrongly, with the first failing reason.

    Failing lines are written to a quarantine table (in a folder of this run
    unless a path is given) and read back; the other lines are written beside it,
    to a table of the same name with `_passed` added.
    """
    m = Model(spark, tables_dir)
    path = quarantine_path or f"{store.new_store(spark, 'quarantine')}/billing_lines"
    return write_split(billing_line_checks(m.raw.billing_lines, m.raw.capacity_extract), schemas.BILLING_LINES.fieldNames(), path)


def unallocated_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed versus allocated cost per billing day, capacity name and meter."""
    m = Model(spark, tables_dir)
    cell = ["UsageDate", "ResourceName", "Meter_cleaned"]
    billed = m.billing.groupBy(*cell).agg(F.sum("PreTaxCost").alias("billed"))
    by = ["Date", "CapacityName", "billing_meter_cleaned"]
    compute = pricing.total(m.compute_contributions(), by, "allocated")
    stored = pricing.total(m.storage_contributions(), by, "allocated")
    allocated = compute.unionByName(stored).groupBy(*by).agg(F.sum("allocated").alias("allocated"))
    cond = ((billed["UsageDate"] == allocated["Date"]) & (billed["ResourceName"] == allocated["CapacityName"])
            & (billed["Meter_cleaned"] == allocated["billing_meter_cleaned"]))
    joined = billed.join(allocated, cond, "left")
    alloc = F.coalesce(F.col("allocated"), F.lit(0.0))
    return joined.select(*[billed[c] for c in cell], "billed", alloc.alias("allocated"),
                         (F.col("billed") - alloc).alias("unallocated"))


def metered_vs_billed_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered CU-hours next to billed quantity per day, capacity and meter."""
    m = Model(spark, tables_dir)
    metered = (m.usage_links().groupBy("Date", "CapacityName", "billing_meter_cleaned")
               .agg((F.sum("amount") / F.lit(pricing.SECONDS_PER_HOUR)).alias("metered_cu_hours")))
    billed = m.billing.groupBy(F.col("UsageDate").alias("Date"), F.col("ResourceName").alias("CapacityName"),
                               F.col("Meter_cleaned").alias("billing_meter_cleaned")) \
        .agg(F.sum("UsageQuantity").alias("billed_quantity"))
    both = metered.join(billed, ["Date", "CapacityName", "billing_meter_cleaned"], "full")
    return both.select("Date", "CapacityName", "billing_meter_cleaned", "metered_cu_hours", "billed_quantity",
                       F.try_divide("metered_cu_hours", "billed_quantity").alias("ratio"))


def rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a capacity's rate for a meter differs from its previous billed day."""
    r = Model(spark, tables_dir).rates.filter(F.col("ResourceName").isNotNull() & F.col("Meter_cleaned").isNotNull())
    w = Window.partitionBy("ResourceName", "Meter_cleaned").orderBy("UsageDate")
    prev = r.select("ResourceName", "Meter_cleaned", "UsageDate", "rate",
                    F.lag("UsageDate").over(w).alias("previous_date"), F.lag("rate").over(w).alias("previous_rate"))
    changed = prev.filter(F.col("previous_date").isNotNull() & (F.col("rate") != F.col("previous_rate")))
    change = F.when(F.col("previous_rate") != 0, F.col("rate") / F.col("previous_rate") - 1)
    return changed.select("ResourceName", "Meter_cleaned", "UsageDate", "previous_date", "previous_rate", "rate",
                          change.alias("change"))


def unknown_billing_capacities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed capacity names matching no current capacity name, with case-only and earlier matches."""
    m = Model(spark, tables_dir)
    current = m.capacities.select("CapacityName").distinct()
    unknown = m.billing.join(current, m.billing["ResourceName"] == current["CapacityName"], "left_anti")
    per_name = unknown.groupBy("ResourceName").agg(
        F.sum("PreTaxCost").alias("cost"), F.count_distinct("UsageDate").alias("days"),
        F.min("UsageDate").alias("first_day"), F.max("UsageDate").alias("last_day"))
    folded = current.select(F.lower("CapacityName").alias("_lower"), "CapacityName") \
        .groupBy("_lower").agg(F.min("CapacityName").alias("case_match"))
    latest_keys = latest_day_rows(m.raw.capacity_extract).select("capacityId", "extracted_at").distinct()
    earlier = (m.raw.capacity_extract.join(latest_keys, ["capacityId", "extracted_at"], "left_anti")
               .select(F.col("CapacityName").alias("_earlier")).distinct())
    out = (per_name.join(folded, F.lower(per_name["ResourceName"]) == folded["_lower"], "left")
           .join(earlier, per_name["ResourceName"] == earlier["_earlier"], "left"))
    return out.select("ResourceName", "cost", "days", "first_day", "last_day", "case_match",
                      F.col("_earlier").isNotNull().alias("earlier_snapshot"))


def mixed_currency_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate cells whose billing rows hold more than one currency."""
    b = Model(spark, tables_dir).billing
    cell = ["UsageDate", "ResourceName", "Meter_cleaned"]
    per = b.groupBy(*cell).agg(F.sort_array(F.collect_set("Currency")).alias("currencies"),
                               F.count(F.lit(1)).alias("lines"))
    return per.filter(F.size("currencies") > 1)


def missing_billing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity-days with metered usage but no billing line at all."""
    m = Model(spark, tables_dir)
    u = (m.usage.groupBy("CapacityWorkspaceKey", "Date").agg(F.sum("sum_CU").alias("cu"))
         .join(m.capacity_links, "CapacityWorkspaceKey"))
    billed = m.billing.select(F.col("UsageDate").alias("Date"), F.col("ResourceName").alias("CapacityName")).distinct()
    return (u.join(billed, ["Date", "CapacityName"], "left_anti")
            .groupBy("CapacityName", "Date").agg((F.sum("cu") / F.lit(pricing.SECONDS_PER_HOUR)).alias("cu_hours")))


def allocation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed versus allocated cost per capacity name and month, with the share allocated.

    billed sums every capacity bill line (currencies unconverted); allocated
    sums compute and storage contributions priced at that capacity's cells;
    coverage = allocated / billed (NULL when nothing is billed).  A low
    coverage flags usage that the mapping or the workspace snapshot misses.
    """
    m = Model(spark, tables_dir)
    by = ["ResourceName", "Year", "Month"]
    billed = pricing.with_month(m.billing, "UsageDate").groupBy(*by).agg(F.sum("PreTaxCost").alias("billed"))
    contrib = (m.compute_contributions().select("Date", "CapacityName", "contribution")
               .unionByName(m.storage_contributions().select("Date", "CapacityName", "contribution")))
    allocated = pricing.with_month(pricing.total(contrib, ["Date", "CapacityName"], "allocated")) \
        .groupBy(F.col("CapacityName").alias("ResourceName"), "Year", "Month").agg(F.sum("allocated").alias("allocated"))
    both = billed.join(allocated, by, "left")
    alloc = F.coalesce("allocated", F.lit(0.0))
    return both.select(*by, "billed", alloc.alias("allocated"), (F.col("billed") - alloc).alias("unallocated"),
                       F.try_divide(alloc, F.col("billed")).alias("coverage"))


def meter_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly range of the daily rate per capacity name and meter, for rate monitoring.

    From the daily rate cells: billed days, lowest, highest and mean daily
    rate, and the days whose rate differs from the previous billed day.
    """
    r = Model(spark, tables_dir).rates.filter(F.col("ResourceName").isNotNull() & F.col("Meter_cleaned").isNotNull())
    w = Window.partitionBy("ResourceName", "Meter_cleaned").orderBy("UsageDate")
    changed = F.lag("rate").over(w).isNotNull() & (F.lag("rate").over(w) != F.col("rate"))
    cells = pricing.with_month(r, "UsageDate").withColumn("_changed", changed)
    return cells.groupBy("ResourceName", "Meter_cleaned", "Year", "Month").agg(
        F.count(F.lit(1)).alias("days"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
        F.avg("rate").alias("mean_rate"), F.count(F.when(F.col("_changed"), 1)).alias("rate_changes"))

