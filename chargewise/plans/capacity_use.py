"""How capacities are used: active items over rolling spans, and the size each capacity needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.operators import pricing, snapshots
from chargewise.plans.model import Model
from chargewise.sources import store

SPANS = (1, 7, 28)
# Size of a distinct-count summary as a power of two; a standard error of about 0.7 %.
SKETCH_SIZE = 14
OVERLOADED_SHARE = 0.01
SMALLEST_SIZE = 2


def store_active_items(usage: DataFrame, items: DataFrame, path: str) -> None:
    """One summary of the distinct items per capacity and day, replacing those of the days in `usage`.

    Days on which only unknown items were used are kept under a NULL capacity, so that
    the summaries also tell which days there are.
    """
    used = usage.select("ItemId", F.to_date("Date").alias("Date")).distinct().join(items.select("ItemId", "capacityId"), "ItemId", "left")
    daily = used.groupBy("capacityId", "Date").agg(F.hll_sketch_agg("ItemId", F.lit(SKETCH_SIZE)).alias("items"))
    store.replace_days(usage.sparkSession, daily, path, "Date", check_schema=False)


def active_items(summaries: DataFrame, spans=SPANS) -> DataFrame:
    """capacityId, Date and items_<n>d, the distinct items of the last n days, from stored daily summaries alone.

    A capacity has a row for every day from its first use to the latest summary.
    A window holds a row a day, however much a capacity was used.
    """
    last = summaries.agg(F.max("Date").alias("_last")).first()[0]
    known = summaries.filter("capacityId is not null")
    days = known.groupBy("capacityId").agg(F.min("Date").alias("_first")).select(
        "capacityId", F.explode(F.sequence(F.col("_first"), F.lit(last).cast("date"))).alias("Date"))
    ahead = Window.partitionBy("capacityId").orderBy("Date")
    return days.join(known, ["capacityId", "Date"], "left").select("capacityId", "Date", *[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("items").over(ahead.rowsBetween(1 - n, 0))), F.lit(0)).cast("double").alias(f"items_{n}d")
        for n in spans])


def rolling_active_items(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Estimated distinct items per capacity in the last day, 7 days and 28 days."""
    m = Model(spark, tables_dir)
    path = f"{store_dir or store.new_store(spark, 'active-items')}/daily_active_items"
    store_active_items(m.raw.usage_extract, m.raw.item_extract, path)
    return active_items(spark.read.schema("capacityId string, items binary, Date date").parquet(path))


def recommend_capacity_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest power of two whose hourly supply each capacity exceeds in at most 1 % of all hours.

    Beside it: the size bought now, the share of the bought supply that was used, and the hours above
    supply; these are open where a size can't be read from the sku.  Hours without use count.
    """
    m = Model(spark, tables_dir)
    span = m.raw.usage_extract.agg(F.to_date(F.min("Date")), F.to_date(F.max("Date"))).first()
    if span[0] is None:
        span = (None, None)
    first, last = (F.lit(day).cast("date") for day in span)
    hours = F.coalesce((F.datediff(last, first) + 1) * 24, F.lit(0))
    supply = pricing.SECONDS_PER_HOUR

    # Sums per item and hour come first, so a hot item meets the items as one row an hour.
    windows = m.raw.usage_extract.select(*schemas.USAGE_WINDOW).distinct()
    hourly = (windows.groupBy("ItemId", F.date_trunc("hour", "Date").alias("hour")).agg(F.sum("sum_CU").alias("cu"))
              .join(m.raw.item_extract.select("ItemId", "capacityId"), "ItemId")
              .groupBy("capacityId", "hour").agg(F.coalesce(F.sum("cu"), F.lit(0.0)).alias("cu")))
    number = F.regexp_extract("sku", "([0-9]+)$", 1).try_cast("bigint")
    sized = m.raw.capacity_extract.withColumn("units", F.when(number > 0, number))
    states = snapshots.daily_state(sized, "capacityId", ["units"])

    days = F.greatest(F.datediff(F.least("last_day", last), F.greatest("first_day", first)) + 1, F.lit(0))
    bought = states.groupBy("capacityId").agg((F.sum(days * F.col("units")) * 24 * supply).alias("supply"),
                                              F.max((days > 0) & F.col("units").isNull()).alias("unsized"))
    day = F.to_date("hour")
    on_day = (hourly["capacityId"] == states["capacityId"]) & day.between(states["first_day"], states["last_day"])
    used = hourly.join(states, on_day).groupBy(hourly["capacityId"]).agg(
        F.sum("cu").alias("use"), F.count(F.when(F.col("cu") > F.col("units") * supply, 1)).alias("over"))

    # Each hour's own size, then how many hours need more than each size that occurs.
    power = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.col("cu") / supply, F.lit(1.0)))))
    power = F.when(power / 2 * supply >= F.col("cu"), power / 2).when(power * supply < F.col("cu"), power * 2).otherwise(power)
    needs = hourly.select("capacityId", F.greatest(power, F.lit(SMALLEST_SIZE)).cast("bigint").alias("size"), F.lit(1).alias("n"))
    smallest = m.raw.capacity_extract.select("capacityId", F.lit(SMALLEST_SIZE).cast("bigint").alias("size"), F.lit(0).alias("n")).distinct()
    larger = Window.partitionBy("capacityId").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = needs.unionByName(smallest).groupBy("capacityId", "size").agg(F.sum("n").alias("n"))
    fitting = counts.withColumn("above", F.coalesce(F.sum("n").over(larger), F.lit(0))).filter(F.col("above") <= OVERLOADED_SHARE * hours)
    fitting = fitting.groupBy("capacityId").agg(F.min("size").alias("recommended_units"))

    latest = sized.groupBy("capacityId").agg(F.max_by(F.struct("CapacityName", "units"), "extracted_at").alias("now"))
    known = ~F.col("unsized") & F.col("now.units").isNotNull()
    return latest.join(bought, "capacityId").join(used, "capacityId", "left").join(fitting, "capacityId").select(
        "capacityId", "now.CapacityName", F.col("now.units").alias("current_units"),
        F.when(known, F.try_divide(F.coalesce("use", F.lit(0.0)), F.col("supply"))).alias("used_share"),
        F.when(known, F.coalesce("over", F.lit(0))).alias("overloaded_hours"), "recommended_units")
