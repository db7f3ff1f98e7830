"""Approximate queries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from chargewise.plans import usage
from chargewise.plans.model import Model


def test_approx_distinct_items_error(spark, sf_dir):
    m = Model(spark, sf_dir)
    items = m.raw.item_extract.filter(F.col("capacityId").isNotNull()).select("ItemId", "capacityId")
    exact = (m.raw.usage_extract.select("ItemId", F.to_date("Date").alias("Date")).join(items, "ItemId")
             .groupBy("capacityId", "Date").agg(F.count_distinct("ItemId").alias("exact")))
    joined = usage.approx_distinct_items(spark, sf_dir).join(exact, ["capacityId", "Date"], "full").collect()
    assert joined
    for r in joined:
        assert r.exact is not None and r.approx_items is not None
        assert abs(r.approx_items - r.exact) <= (1 if r.exact < 20 else 0.05 * r.exact)


def test_approx_quantile_ranks(spark, sf_dir):
    values = {}
    for r in Model(spark, sf_dir).usage.filter(F.col("sum_CU").isNotNull()).select(
            "OperationName_cleaned", "sum_CU").collect():
        values.setdefault(r.OperationName_cleaned, []).append(r.sum_CU)
    out = usage.approx_cu_quantiles(spark, sf_dir).collect()
    assert {r.OperationName_cleaned for r in out} == set(values)
    for r in out:
        vals = sorted(values[r.OperationName_cleaned])
        n = len(vals)
        assert r.fact_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - math.ceil(q * n)) <= max(0.01 * n, 1)
