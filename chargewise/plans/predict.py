"""Meter suggestions for operations the mapping does not cover.

A multinomial naive Bayes model over operation features, trained on the
mapped operations and applied to the unmapped ones, all as joins and
aggregations.  Features of an operation are the words of its raw spellings
in usage and the kinds of items that run it.  Candidates for an operation
are the meters sharing at least one feature with it, reached by an
equi-join on the feature, so no operation is paired with every meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.operators.mapping import meter_links
from chargewise.plans.model import Model
from chargewise.sources import store


def operation_totals(usage: DataFrame) -> DataFrame:
    """CU and fact rows per operation spelling and item kind: all that features and totals need of usage."""
    return usage.groupBy("OperationName_cleaned", "OperationName", "ItemKind").agg(
        F.sum("sum_CU").alias("cu_seconds"), F.count(F.lit(1)).alias("fact_rows"))


def operation_features(usage: DataFrame) -> DataFrame:
    """Distinct (OperationName_cleaned, feature) from spellings and item kinds.

    Spellings and (operation, kind) pairs are made distinct first, so the
    word split runs once per spelling rather than once per usage row.
    """
    spellings = usage.select("OperationName_cleaned", "OperationName").distinct()
    words = (spellings.select("OperationName_cleaned", F.explode(F.split(F.lower("OperationName"), "[^a-z]+")).alias("w"))
             .filter(F.length("w") > 0).select("OperationName_cleaned", F.concat(F.lit("word:"), "w").alias("feature")))
    kinds = usage.filter(F.col("ItemKind").isNotNull()).select("OperationName_cleaned", "ItemKind").distinct().select(
        "OperationName_cleaned", F.concat(F.lit("kind:"), "ItemKind").alias("feature"))
    return (words.unionByName(kinds).filter(F.col("OperationName_cleaned").isNotNull()
                                            & (F.col("OperationName_cleaned") != "")).distinct())


def train(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feature counts per meter, meter totals with log prior) from labelled operations.

    labels: OperationName_cleaned, billing_meter_cleaned.
    """
    labelled = features.join(labels, "OperationName_cleaned")
    counts = labelled.groupBy("feature", "billing_meter_cleaned").agg(F.count(F.lit(1)).alias("c"))
    # Two scalars: the vocabulary size and the number of labelled operations.
    vocab = features.select("feature").distinct().count()
    n_ops = labels.select("OperationName_cleaned").distinct().count()
    totals = labelled.groupBy("billing_meter_cleaned").agg(F.count(F.lit(1)).alias("t"))
    per_meter = labels.groupBy("billing_meter_cleaned").agg(F.count_distinct("OperationName_cleaned").alias("k"))
    meters = totals.join(per_meter, "billing_meter_cleaned").select(
        "billing_meter_cleaned", (F.log("k") - F.log(F.lit(float(max(n_ops, 1))))).alias("log_prior"),
        F.log(F.col("t") + F.lit(float(vocab))).alias("log_norm"))
    return counts, meters


def predict(features: DataFrame, counts: DataFrame, meters: DataFrame) -> DataFrame:
    """Best meter per operation with its posterior share among the candidate meters."""
    n = features.groupBy("OperationName_cleaned").agg(F.count(F.lit(1)).alias("n_features"))
    shared = features.join(counts, "feature").groupBy("OperationName_cleaned", "billing_meter_cleaned").agg(
        F.sum(F.log(F.col("c") + 1)).alias("evidence"), F.count(F.lit(1)).alias("shared_features"))
    scored = (shared.join(n, "OperationName_cleaned").join(meters, "billing_meter_cleaned")
              .withColumn("score", F.col("log_prior") - F.col("n_features") * F.col("log_norm") + F.col("evidence")))
    w = Window.partitionBy("OperationName_cleaned")
    scored = scored.withColumn("p", F.exp(F.col("score") - F.max("score").over(w)))
    scored = scored.withColumn("confidence", F.col("p") / F.sum("p").over(w))
    best = scored.groupBy("OperationName_cleaned").agg(
        F.max_by(F.struct("billing_meter_cleaned", "confidence", "shared_features"), "score").alias("b"))
    # An operation that shares no feature with a mapped one gets the commonest meter, at its share of the mapped ones.
    common = meters.orderBy(F.col("log_prior").desc(), "billing_meter_cleaned").first()
    if common is not None:
        rest = n.join(best, "OperationName_cleaned", "left_anti").select("OperationName_cleaned", F.struct(
            F.lit(common["billing_meter_cleaned"]).alias("billing_meter_cleaned"),
            F.exp(F.lit(common["log_prior"])).alias("confidence"), F.lit(0).cast("long").alias("shared_features")).alias("b"))
        best = best.unionByName(rest)
    return best.select("OperationName_cleaned", F.col("b.billing_meter_cleaned").alias("suggested_meter_cleaned"),
                       F.col("b.confidence").alias("confidence"), F.col("b.shared_features").alias("shared_features"))


def predict_unmapped_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested billing meter for each unmapped usage operation, with confidence and its CU.

    The usage fact is built once and kept as a small table of totals, which training,
    prediction and the CU read.
    """
    m = Model(spark, tables_dir)
    totals = store.kept(spark, operation_totals(m.usage), "operation_totals")
    feats = operation_features(totals)
    labels = meter_links(m.mapping).select(F.col("operation_cleaned").alias("OperationName_cleaned"),
                                           "billing_meter_cleaned")
    counts, meters = train(feats, labels)
    unmapped = feats.join(labels.select("OperationName_cleaned").distinct(), "OperationName_cleaned", "left_anti")
    guess = predict(unmapped, counts, meters)
    cu = totals.groupBy("OperationName_cleaned").agg(*[F.sum(c).alias(c) for c in ("cu_seconds", "fact_rows")])
    return (guess.join(m.meter_spellings.withColumnRenamed("billing_meter_cleaned", "suggested_meter_cleaned"),
                       "suggested_meter_cleaned", "left")
            .withColumnRenamed("billing_meter", "suggested_meter")
            .join(cu, "OperationName_cleaned", "left")
            .select("OperationName_cleaned", "suggested_meter_cleaned", "suggested_meter", "confidence",
                    "shared_features", "cu_seconds", "fact_rows"))
