"""Scalar column functions on edge cases."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargewise.functions import composite_key, normalize_key, parse_day, path_segment, rewrite_alias, unit_rate


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_normalize_key(spark):
    got = _one(spark, normalize_key("s"), [("Query (Interactive)",), ("Gen1",), ("Gen2",), ("123",), (None,)],
               "s string")
    assert got == ["queryinteractive", "gen", "gen", "", None]


def test_composite_key(spark):
    got = _one(spark, composite_key("a", "b"), [("C1", "W1"), (None, "W1"), (None, None)], "a string, b string")
    assert got == ["C1-W1", "W1", ""]


def test_parse_day(spark):
    got = _one(spark, parse_day("d"), [(20250301,), (20251340,), (None,), (2025031,), (-20250301,)], "d bigint")
    assert got == [dt.date(2025, 3, 1), None, None, None, None]


def test_path_segment(spark):
    rows = [("/subscriptions/s/resourcegroups/g/providers/p/capacities/capa",), ("a/b",), (None,)]
    assert _one(spark, path_segment("p", 8), rows, "p string") == ["capa", None, None]


def test_unit_rate(spark):
    got = _one(spark, unit_rate("c", "q"), [(1.5, 6.0), (1.0, 0.0), (0.0, 0.0), (float("nan"), 1.0)],
               "c double, q double")
    assert got == [0.25, None, None, None]


def test_rewrite_alias_is_case_sensitive(spark):
    rows = [("Data Movement Operations via API CU",), ("operations via api",)]
    assert _one(spark, rewrite_alias("m"), rows, "m string") == [
        "Data Movement Operations via Proxy CU", "operations via api"]


def test_round_half_away_from_zero_on_shortest_form(spark):
    got = spark.range(1).select(F.round(F.lit(0.00015), 4), F.round(F.lit(0.22225), 4)).first()
    assert tuple(got) == (0.0002, 0.2223)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=5))
def test_normalize_key_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string").select(normalize_key("s").alias("k"))
    once = [r.k for r in df.collect()]
    twice = [r.k for r in df.select(normalize_key("k").alias("k")).collect()]
    assert once == twice
    assert all(k == "".join(c for c in v if c.isascii() and c.isalpha()).lower() for k, v in zip(once, values))
