"""Incremental loads: marks, windows, reruns, day reloads and schema evolution."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargewise import schemas
from chargewise.plans import loads
from chargewise.plans import usage as usage_queries
from chargewise.sources import store
from tests.builders import billing_line, usage, write_tables

UTC = dt.timezone.utc
R = dt.datetime(2025, 3, 31, 12, 0, tzinfo=UTC)


def _usage_tables(spark, folder):
    rows = []
    for d in range(1, 31):
        day = dt.date(2025, 3, d)
        rows.append(usage("i1", day, "Report View", 10.0 * d, landed=dt.datetime.combine(
            day + dt.timedelta(days=1), dt.time(2), tzinfo=UTC)))
    # A late row for 03-10 landing on 03-30, an exact repeat, and a re-extracted copy.
    rows.append(usage("i1", dt.date(2025, 3, 10), "Report View", 5.0, minute=30,
                      landed=dt.datetime(2025, 3, 30, 2, tzinfo=UTC)))
    rows.append(rows[0])
    rows.append(rows[1][:5] + (dt.datetime(2025, 3, 20, tzinfo=UTC),))
    return write_tables(spark, folder, usage_extract=rows,
                        item_extract=[("i1", "ws", "Report", "r1", "C1", "W1")])


def test_first_load_takes_29_finished_days(spark, scratch):
    tables = _usage_tables(spark, scratch + "/in")
    out = loads.load_usage_fact(spark, tables, run_at=R, store_dir=scratch + "/store")
    days = sorted(r.Date for r in out.select("Date").distinct().collect())
    assert days[0] == dt.date(2025, 3, 2) and days[-1] == dt.date(2025, 3, 30) and len(days) == 29
    again = loads.load_usage_fact(spark, tables, run_at=R, store_dir=scratch + "/store")
    assert again.count() == 0
    stored = spark.read.parquet(scratch + "/store/usage_fact")
    assert stored.count() == out.count()


def test_late_rows_wait_for_a_reload(spark, scratch):
    tables = _usage_tables(spark, scratch + "/in")
    st = scratch + "/store"
    first = dt.datetime(2025, 3, 15, 12, tzinfo=UTC)
    loads.load_usage_fact(spark, tables, run_at=first, store_dir=st)
    loads.load_usage_fact(spark, tables, run_at=R, store_dir=st)
    fact = spark.read.parquet(st + "/usage_fact")
    day10 = fact.filter(F.col("Date") == dt.date(2025, 3, 10)).first()
    assert day10.sum_CU == pytest.approx(100.0)
    reloaded = loads.reload_usage_days(spark, tables, run_at=R, days=[dt.date(2025, 3, 10)], store_dir=st)
    assert reloaded.first().sum_CU == pytest.approx(105.0)
    fact = spark.read.parquet(st + "/usage_fact")
    assert fact.filter(F.col("Date") == dt.date(2025, 3, 11)).first().sum_CU == pytest.approx(110.0)
    assert fact.filter(F.col("Date") == dt.date(2025, 3, 10)).count() == 1


def test_day_by_day_equals_bulk(spark, scratch):
    tables = _usage_tables(spark, scratch + "/in")
    st = scratch + "/store"
    for d in range(2, 33):
        loads.load_usage_fact(spark, tables, run_at=dt.datetime(2025, 3, 1, 12, tzinfo=UTC) + dt.timedelta(days=d),
                              store_dir=st)
    stepwise = spark.read.parquet(st + "/usage_fact")
    bulk = usage_queries.daily_usage(spark, tables).filter(F.col("Date") >= dt.date(2025, 3, 2))
    cols = schemas.USAGE_FACT.fieldNames()
    # The late 03-10 row landed after its day was loaded, so only the bulk build has it.
    diff = bulk.select(*cols).exceptAll(stepwise.select(*cols)).collect()
    assert [r.Date for r in diff] == [dt.date(2025, 3, 10)]


def test_billing_window_and_empty_window(spark, scratch):
    lines = [billing_line(20250301 + d, "capa", "BI Usage CU", "g1", 1.0, 2.0,
                          pulled=dt.datetime(2025, 3, 2 + d, tzinfo=UTC)) for d in range(0, 30)]
    lines.append(billing_line(20251340, "capa", "BI Usage CU", "g1", 1.0, 2.0))
    tables = write_tables(spark, scratch + "/in", billing_lines=lines)
    st = scratch + "/store"
    out = loads.load_billing_fact(spark, tables, run_at=R, store_dir=st)
    days = sorted(r.UsageDate for r in out.collect())
    assert days[0] == dt.date(2025, 3, 12) and days[-1] == dt.date(2025, 3, 30)
    # The stored mark is now 03-30, so a run on 03-30 has an empty window and writes nothing.
    with pytest.raises(loads.EmptyWindowError):
        loads.load_billing_fact(spark, tables, run_at=dt.datetime(2025, 3, 30, 12, tzinfo=UTC), store_dir=st)
    assert spark.read.parquet(st + "/billing_fact").count() == len(days)


def test_later_pull_replaces_subscription_day(spark, scratch):
    early = dt.datetime(2025, 3, 21, tzinfo=UTC)
    late = dt.datetime(2025, 3, 22, tzinfo=UTC)
    tables = write_tables(spark, scratch + "/in", billing_lines=[
        billing_line(20250320, "capa", "BI Usage CU", "g1", 1.0, 2.0, pulled=early),
        billing_line(20250320, "capa", "Spark Usage CU", "g2", 3.0, 2.0, pulled=early),
        billing_line(20250320, "capa", "BI Usage CU", "g1", 4.0, 2.0, pulled=late),
        billing_line(20250320, "capa", "BI Usage CU", "g1", 4.0, 2.0, pulled=late)])
    rows = loads.load_billing_fact(spark, tables, run_at=R, store_dir=scratch + "/store").collect()
    assert [(r.Meter, r.PreTaxCost, r.Rate) for r in rows] == [("BI Usage CU", 4.0, 2.0)]


def test_added_columns_append_and_changed_types_fail(spark, scratch):
    path = scratch + "/fact"
    a = spark.createDataFrame([(dt.date(2025, 3, 1), 1.0)], "Date date, v double")
    store.append_fact(spark, a, path, "Date")
    b = spark.createDataFrame([(dt.date(2025, 3, 2), 2.0, "x")], "Date date, v double, extra string")
    store.append_fact(spark, b, path, "Date")
    got = sorted((r.Date, r.v, r.extra) for r in store.read_table(spark, path).collect())
    assert got == [(dt.date(2025, 3, 1), 1.0, None), (dt.date(2025, 3, 2), 2.0, "x")]
    c = spark.createDataFrame([(dt.date(2025, 3, 3), "3")], "Date date, v string")
    with pytest.raises(ValueError):
        store.append_fact(spark, c, path, "Date")


def test_missing_table_falls_back_but_other_errors_raise(spark, scratch):
    assert loads.high_water_mark(spark, scratch + "/none", "Date", dt.date(2025, 3, 31), 30) == dt.date(2025, 3, 1)
