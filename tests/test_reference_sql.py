"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from chargewise.plans import billing, capacity_use, costs, dimensions, loads, mapping, model_queries, statements, usage
from chargewise.plans.reference import SQL_DIR, reference_sql
from chargewise.streaming import ingest
from tests.support import duckdb_rows, row_differences, spark_rows

MODULES = (billing, costs, dimensions, loads, mapping, model_queries, usage, ingest, statements, capacity_use)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "model_views")


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, sf_dir, name):
    got_cols, got = spark_rows(query_function(name)(spark, sf_dir))
    want_cols, want = duckdb_rows(sf_dir, reference_sql(name))
    assert got_cols == want_cols
    assert row_differences(got, want) == []
