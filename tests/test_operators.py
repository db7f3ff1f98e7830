"""Header cleaning, stacking by name, calendar and billing joins, and model summaries."""

import datetime as dt

import pytest

from tests.builders import usage, write_tables
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.operators.mapping import meter_spellings
from chargewise.operators.pricing import join_billing_dimensions, join_calendar
from chargewise.plans.billing import counted_copies, with_repeats
from chargewise.plans.loads import reload_usage_days
from chargewise.plans.mapping import build_mapping
from chargewise.plans.model import Model
from chargewise.plans.model_queries import summarize, summarize_model

from chargewise.sources.calendar import calendar
from chargewise.sources.extracts import clean_headers, read_exports, union_tables


def test_clean_headers(spark):
    df = spark.createDataFrame([(1, 2.0)], "`Capacities[Capacity Name]` int, `[sum_CU]` double")
    assert clean_headers(df, drop_spaces=True).columns == ["CapacityName", "sum_CU"]
    assert clean_headers(df, drop_spaces=False).columns == ["Capacity Name", "sum_CU"]


def test_union_tables_by_name(spark):
    a = spark.createDataFrame([("op", "m")], "operation string, billing_meter string")
    b = spark.createDataFrame([("m2", "x"), ("m2", "x")], "billing_meter string, item string")
    got = sorted((tuple(r) for r in union_tables(a, b).select("operation", "billing_meter", "item").collect()),
                 key=str)
    assert got == sorted([("op", "m", None), (None, "m2", "x"), (None, "m2", "x")], key=str)


def test_exports_of_two_versions_stack(spark, scratch):
    # Made-up exports; the second has an unknown column and a state that isn't a number.
    spark.createDataFrame([("C1", "capa", 1)], "`Capacities[capacity Id]` string, `Capacities[Capacity Name]` string, `[state]` int").write.parquet(f"{scratch}/a")
    spark.createDataFrame([("C2", "?", 5)], "`Capacities[capacityId]` string, `Capacities[state]` string, `[more]` int").write.parquet(f"{scratch}/b")
    got = read_exports(spark, [f"{scratch}/a", f"{scratch}/b"], "capacity_extract")
    assert got.schema == schemas.CAPACITY_EXTRACT
    assert sorted((r.capacityId, r.CapacityName, r.state) for r in got.collect()) == [("C1", "capa", 1), ("C2", None, None)]


def test_calendar_and_join(spark):
    cal = calendar(spark, dt.date(2025, 1, 1), 365)
    assert cal.count() == 365 and cal.agg(F.max("Date")).first()[0] == dt.date(2025, 12, 31)
    fact = spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(2026, 1, 1),)], "Date date")
    got = sorted((r.Date, r.Year, r.Month) for r in join_calendar(fact, cal).collect())
    assert got == [(dt.date(2025, 3, 1), 2025, 3), (dt.date(2026, 1, 1), None, None)]


def test_billing_dimensions_never_repeat_a_line(spark):
    b = spark.createDataFrame([("capa", "biusagecu", 10.0), ("CAPA", "orphan", 1.0)], "ResourceName string, Meter_cleaned string, PreTaxCost double")
    c = spark.createDataFrame([("C2", "capa", "south", "S", "o", 2), ("C1", "capa", "north", "S", "o", 2), ("C0", "capa", "old", "S", "o", 1)],
                              "capacityId string, CapacityName string, region string, sku string, Owners string, extracted_at int")
    mapping = spark.createDataFrame([("a", "BI Usage CU", "a", "biusagecu"), ("b", "BI usage CU", "b", "biusagecu")], schemas.MAPPING)
    got = sorted((r.ResourceName, r.capacityId, r.region, r.billing_meter, r.PreTaxCost)
                 for r in join_billing_dimensions(b, c, meter_spellings(mapping)).collect())
    assert got == [("CAPA", None, None, None, 1.0), ("capa", "C1", "north", "BI Usage CU", 10.0)]


def test_summarize_matches_direct_sums(spark, sf_dir):
    m = Model(spark, sf_dir)
    by_region = {r.region: r.sum_CU for r in summarize(m, "usage", ["region"]).collect()}
    assert sum(v for v in by_region.values() if v is not None) == pytest.approx(
        m.usage.agg(F.sum("sum_CU")).first()[0])
    region = m.capacities.filter("region is not null").first()["region"]
    sliced = summarize(m, "billing", ["Year", "Month"], where={"region": [region]})
    direct = (m.billing.join(m.capacities.filter(F.col("region") == region).select(
        F.col("CapacityName").alias("ResourceName")).distinct(), "ResourceName").agg(F.sum("PreTaxCost")).first()[0])
    assert sum(r.PreTaxCost for r in sliced.collect()) == pytest.approx(direct)
    assert summarize(m, "billing", ["Year"], where={"WorkspaceName": ["x"]}).collect() == []


def test_summary_puts_facts_side_by_side(spark, sf_dir):
    m = Model(spark, sf_dir)
    rows = summarize_model(spark, sf_dir).collect()
    assert sum(r.PreTaxCost or 0 for r in rows) == pytest.approx(m.billing.agg(F.sum("PreTaxCost")).first()[0])
    assert len({(r.region, r.sku, r.billing_meter_cleaned) for r in rows}) == len(rows)


def test_all_but_one_of_equal_rows_repeat(spark):
    rows = [("a", None, 3)] * 5 + [("a", None, 1), ("a", None, 1), ("b", "x", 2), ("c", "x", 9)]
    df = spark.createDataFrame(rows, "k string, n string, t int")
    checked = counted_copies(df, ["k", "n"], order=["t"]).withColumn("_reason", F.when(F.col("t") == 9, "late"))
    out = with_repeats(checked, df.columns).collect()
    assert sorted((r.k, r.t) for r in out if r._reason is None) == [("a", 1), ("b", 2)]
    assert sum(r._reason == "repeat" for r in out) == 6 and sum(r._reason == "late" for r in out) == 1


def test_many_copies_are_spread_over_tasks(spark):
    df = spark.range(45_000).selectExpr("'a' AS k", "CAST(NULL AS string) AS n", "CAST(id % 2 AS int) AS t")
    counted = counted_copies(df, ["k", "n"], order=["t"])
    assert "RepartitionByExpression" not in counted._jdf.queryExecution().optimizedPlan().toString()
    out = with_repeats(counted.withColumn("_reason", F.lit(None).cast("string")), df.columns)
    assert {(r.t, r._reason): r["count"] for r in out.groupBy("t", "_reason").count().collect()} == {
        (0, None): 1, (0, "repeat"): 22_499, (1, "repeat"): 22_500}
    assert out.select(F.spark_partition_id()).distinct().count() > 2


def test_changed_override_reaches_the_next_mapping(spark, scratch):
    # Made-up overrides; each occurs twice.
    tables = {"meter_pages": [], "meter_overrides": [("Report View", "First CU")] * 2}
    write_tables(spark, scratch, **tables)
    assert {r.billing_meter for r in Model(spark, scratch).mapping.collect()} == {"First CU"}
    write_tables(spark, scratch, **tables | {"meter_overrides": [("Report View", "Second CU")] * 2})
    spark.catalog.clearCache()
    assert {r.billing_meter for r in Model(spark, scratch).mapping.collect()} == {"Second CU"}
    root = f"{scratch}/model"
    build_mapping(spark, scratch, root)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/meters").collect()] == [("secondcu", "Second CU")]


def test_reload_empties_a_day_without_rows(spark, scratch):
    day = lambda n: dt.date(2025, 3, n)
    write_tables(spark, scratch, usage_extract=[usage("i", day(1), "Op", 1.0), usage("i", day(2), "Op", 2.0)], item_extract=[])
    root = f"{scratch}/store"
    reload_usage_days(spark, scratch, days=[day(1), day(2)], store_dir=root)
    write_tables(spark, scratch, usage_extract=[usage("i", day(2), "Op", 3.0)], item_extract=[])
    assert reload_usage_days(spark, scratch, days=[day(1)], store_dir=root).collect() == []
    assert [(r.Date, r.sum_CU) for r in spark.read.parquet(f"{root}/usage_fact").collect()] == [(day(2), 2.0)]
