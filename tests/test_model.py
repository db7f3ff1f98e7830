"""The model's mapping table is reused only while its inputs keep their content."""

import datetime as dt

from chargewise.plans.model import Model
from tests.builders import page, write_tables


def test_mapping_follows_its_inputs(spark, scratch):
    pages = [(1, "u", dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
              page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"]]))]
    folder = write_tables(spark, scratch, meter_pages=pages, meter_overrides=[])
    first = {r.operation: r.billing_meter for r in Model(spark, folder).mapping.collect()}
    again = {r.operation: r.billing_meter for r in Model(spark, folder).mapping.collect()}
    assert first == again == {"Report View": "BI Usage CU"}
    write_tables(spark, folder, meter_overrides=[("Report View", "Other CU")])
    changed = {r.operation: r.billing_meter for r in Model(spark, folder).mapping.collect()}
    assert changed == {"Report View": "Other CU"}
