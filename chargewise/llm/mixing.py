"""A training mix: how often each source's documents are read, and when.

Sources get shares of all words by weight, but no source is read more than a
few times over.  Each source also has a schedule, its weight over the course of
training.  A document's place in its source's stream of words is turned into a
training position by inverting the integral of that schedule, and the mix is
sorted by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
# Each source's documents are dealt over so many slices, so that no window holds a whole source.
# The table of slices stays small enough to broadcast; a larger one costs another shuffle of all texts.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pick(values: Sequence[float], number: Column) -> Column:
    """The number-th value, from 1, of the endlessly repeated sequence."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(number - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds number and target to rows of (source, source_size), one a source.

    Weights go to sources in code point order, null last, over and over.  All
    words are shared out by weight; a source stops at `most` times its size, and
    the others share the excess, until none is above.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    numbered = numbered.withColumns({"weight": _pick(weights, F.col("number")), "limit": most * F.col("source_size")})
    # Sources reach their limits in the order of limit / weight; the level is what a unit of weight gets once those have stopped.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = numbered.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "number", "level")))
    return levels.withColumn("reached", first.over(everything)["level"]).select(
        "source", "source_size", "number", F.least("limit", F.col("weight") * F.col("reached")).alias("target"))


def _ordered(docs: DataFrame) -> DataFrame:
    order = F.xxhash64("doc_id", F.lit(7))
    return docs.withColumns({"_size": word_count(F.col("text")), "_order": order,
                             "_slice": F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(SLICES))})


def _placed(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Adds `_before`, the words of the source ahead of the row, from the slices' own sums."""
    joined = rows.join(slices, rows["source"].eqNullSafe(slices["_source"]) & (rows["_slice"] == slices["_of"])).drop("_source", "_of")
    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn("_before", F.col("_ahead") + F.coalesce(F.sum("_size").over(within), F.lit(0)))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3,
          schedules: Sequence[tuple[float, float]] = ((1, 1), (1.5, 0.5), (0.5, 1.5))) -> DataFrame:
    """docs with `_size`, `_source_size`, `_target` and `_positions`, the training positions from 0 to 1 of each reading.

    docs needs doc_id, source and text; other columns stay, unless their names
    begin with an underscore.  A source read r times has all its documents read
    floor(r) times, and documents in a fixed random order once more until the
    target is next; one further document, the one that lands nearest, closes the
    rest.  schedules are (first, last) weights of straight lines over training,
    given to sources like `weights`.  Sizes count words; a null or empty text has
    size 0 and is read like its neighbours.  Rows that repeat an id stand side by side.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("_")])
    rows = _ordered(docs)
    sized = saved(rows.select("doc_id", "source", "_size", "_order", "_slice"), "mix-sizes")
    parts = sized.groupBy("source", "_slice").agg(F.sum("_size").alias("words"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = sources.select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        full.alias("_full"), F.round(F.col("target") - full * F.col("source_size")).cast("long").alias("_rest"),
        _pick([a for a, _ in schedules], F.col("number")).alias("_w0"), _pick([b for _, b in schedules], F.col("number")).alias("_w1"))
    ahead = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = parts.withColumn("_ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).join(
        sources, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "words").withColumnRenamed("_slice", "_of")
    slices = saved(slices, "mix-slices")

    ends = F.col("_before") + F.col("_size")
    small = _placed(sized, slices)
    chosen = small.groupBy("source").agg(F.max(F.when(ends <= F.col("_rest"), ends)).alias("reached"))
    chosen = chosen.select(F.col("source").alias("_s"), F.coalesce("reached", F.lit(0)).alias("_reached"))
    gap = F.col("_rest") - F.col("_reached")
    closing = (small.join(chosen, F.col("source").eqNullSafe(F.col("_s")))
               .filter((ends > F.col("_rest")) & (F.abs(F.col("_size") - gap) < gap)).groupBy("source")
               .agg(F.min(F.struct(F.abs(F.col("_size") - gap), "_order")).alias("closing"))
               .select(F.col("source").alias("_c"), F.col("closing._order").alias("_closing")))
    slices = saved(slices.join(closing, F.col("_source").eqNullSafe(F.col("_c")), "left").drop("_c"), "mix-plan")

    placed = _placed(rows, slices)
    once_more = (ends <= F.col("_rest")) | F.coalesce(F.col("_order") == F.col("_closing"), F.lit(False))
    readings = (F.col("_full") + F.when(once_more, 1).otherwise(0)).cast("int")
    total = F.greatest(F.col("_target"), F.lit(1.0))

    def position(reading: Column) -> Column:
        share = F.least((reading * F.col("_source_size") + F.least("_before", F.when(reading < F.col("_full"), F.col("_before"))
                                                                   .otherwise(F.col("_rest")))) / total, F.lit(1.0))
        # The share read by time t is (w0 t + (w1 - w0) t^2 / 2) / ((w0 + w1) / 2); this is its inverse.
        w0, w1 = F.col("_w0"), F.col("_w1")
        return share * (w0 + w1) / (w0 + F.sqrt(w0 * w0 + (w1 * w1 - w0 * w0) * share))

    positions = F.when(readings > 0, F.transform(F.sequence(F.lit(0), readings - 1), position)).otherwise(F.array().cast("array<double>"))
    return placed.select(*docs.columns, "_size", "_source_size", "_target", positions.alias("_positions"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: docs' own columns, a row for each reading, sorted by training position."""
    plan = mixed(docs, **options)
    columns = [c for c in docs.columns if not c.startswith("_")]
    return plan.withColumn("_position", F.explode("_positions")).orderBy("_position", F.xxhash64("doc_id")).select(*columns)
