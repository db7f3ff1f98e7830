"""Billing API response bodies to typed rows."""

import datetime as dt

from chargewise.sources.responses import billing_response_rows

# Made-up response bodies for the test: columns in different orders, an
# integral cost without a fraction, a null value and a body without rows.
BODY_A = ('{"properties": {"nextLink": null, "columns": [{"name": "PreTaxCost"}, {"name": "Meter"},'
          ' {"name": "UsageDate"}], "rows": [[0, "x", 20250301], [0.5, null, 20250302]]}}')
BODY_B = '{"properties": {"nextLink": null, "columns": [{"name": "Meter"}, {"name": "PreTaxCost"}], "rows": []}}'
BODY_C = ('{"properties": {"columns": [{"name": "Meter"}, {"name": "PreTaxCost"}, {"name": "UsageQuantity"}],'
          ' "rows": [["m", 12, "oops"]]}}')


def test_positional_rows_by_name(spark):
    at = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    bodies = spark.createDataFrame([(1, at, BODY_A), (2, at, BODY_B), (3, at, BODY_C)],
                                   "response_id bigint, pulled_at timestamp, body string")
    rows = sorted(billing_response_rows(bodies).collect(), key=lambda r: (r.response_id, r.row_idx))
    assert [(r.response_id, r.row_idx, r.PreTaxCost, r.Meter, r.UsageDate, r.UsageQuantity) for r in rows] == [
        (1, 0, 0.0, "x", 20250301, None), (1, 1, 0.5, None, 20250302, None), (3, 0, 12.0, "m", None, None)]
