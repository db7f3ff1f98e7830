"""Override upsert semantics on the mapping key."""

import pytest

from chargewise.sources.store import upsert


def test_overrides_win_and_null_keys_never_match(spark):
    target = spark.createDataFrame([("a", "old1"), ("a", "old2"), ("b", "keep"), (None, "tn")], "k string, v string")
    source = spark.createDataFrame([("a", "new"), ("c", "ins"), (None, "sn")], "k string, v string")
    got = sorted(((r.k or "~"), r.v) for r in upsert(target, source, "k").collect())
    assert got == [("a", "new"), ("a", "new"), ("b", "keep"), ("c", "ins"), ("~", "sn"), ("~", "tn")]


def test_duplicate_source_keys_fail(spark):
    target = spark.createDataFrame([("a", "x")], "k string, v string")
    source = spark.createDataFrame([("a", "y"), ("a", "z")], "k string, v string")
    with pytest.raises(ValueError):
        upsert(target, source, "k")
