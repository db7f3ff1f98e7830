"""Checks and histories worked out by hand; every row is made up for the tests."""

import datetime as dt

import pytest

from chargewise.plans import billing, dimensions, usage as usage_plans
from chargewise.sources.extracts import Tables
from tests.builders import EXTRACTED, billing_line, capacity, usage, workspace, write_tables

DAY = dt.timedelta(days=1)


def test_restated_day_gives_first_and_last_cost(spark, scratch):
    early, late = EXTRACTED - DAY, EXTRACTED
    lines = [billing_line(20250301, "capa", "M", "g1", 5.0, 1.0, pulled=early)] * 2 + [
        billing_line(20250301, "capa", "M", "g2", 1.0, 1.0, pulled=early),
        billing_line(20250301, "capa", "M", "g1", 7.5, 1.0, pulled=late),
        billing_line(20250302, "capa", "M", "g1", 9.0, 1.0, pulled=late)]
    got = billing.billing_restatements(spark, write_tables(spark, scratch, billing_lines=lines)).collect()
    assert [(r.SubscriptionId, r.UsageDate, r.pulls, r.first_cost, r.last_cost, r.change) for r in got] == [
        ("s1", dt.date(2025, 3, 1), 2, 6.0, 7.5, 1.5)]


def test_billed_names_without_a_current_capacity(spark, scratch):
    write_tables(
        spark, scratch,
        capacity_extract=[capacity("C1", "capa"), capacity("C0", "old", at=EXTRACTED - DAY)],
        billing_lines=[billing_line(20250301, "CapA", "M", "g1", 2.0, 1.0), billing_line(20250302, "CapA", "M", "g1", 3.0, 1.0),
                       billing_line(20250301, "old", "M", "g2", 4.0, 1.0), billing_line(20250301, "capa", "M", "g3", 8.0, 1.0)])
    got = {r.ResourceName: (r.cost, r.days, r.case_match, r.earlier_snapshot)
           for r in billing.unknown_billing_capacities(spark, scratch).collect()}
    assert got == {"CapA": (5.0, 2, "capa", False), "old": (4.0, 1, None, True)}


def test_history_splits_at_changes_and_returns(spark, scratch):
    names = ["a", "a", "b", "a"]
    rows = [workspace("w1", name, "C1", at=EXTRACTED + k * DAY) for k, name in enumerate(names)] + [workspace("w2", "z", None)]
    got = dimensions.workspace_history(spark, write_tables(spark, scratch, workspace_extract=rows)).selectExpr(
        "WorkspaceId", "WorkspaceName", "date(valid_from)", "date(valid_to)", "in_latest").collect()
    first = EXTRACTED.date()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == [
        ("w1", "a", first, first + 2 * DAY, True), ("w1", "b", first + 2 * DAY, first + 3 * DAY, True),
        ("w1", "a", first + 3 * DAY, None, True), ("w2", "z", first, None, False)]


def test_spike_is_measured_against_the_days_before(spark, scratch):
    start = dt.date(2025, 3, 1)
    rows = [usage(item, start + k * DAY, "op", 10.0 + 2 * (k % 2)) for item in "ab" for k in range(8)]
    rows += [usage("a", start + 8 * DAY, "op", 15.0)] * 2 + [usage("b", start + 8 * DAY, "op", 13.9)]
    got = usage_plans.usage_spikes(spark, write_tables(spark, scratch, usage_extract=rows)).collect()
    assert [(r.ItemId, r.Date) for r in got] == [("a", start + 8 * DAY)]
    assert (got[0].cu, got[0].mean_cu, got[0].std_cu, got[0].z) == pytest.approx((15.0, 11.0, 1.0, 4.0))


def test_tables_are_found_by_a_path_with_a_scheme(spark, scratch):
    write_tables(spark, scratch, meter_overrides=[("op", "meter")])
    spark.createDataFrame([("a", "ws", "Report", "a", "C1", "W1")], "ItemId string, WorkspaceName string, ItemKind string, "
                          "ItemName string, capacityId string, WorkspaceId string").write.parquet(f"{scratch}/item_extract")
    tables = Tables(spark, f"file://{scratch}")
    assert tables.meter_overrides.count() == 1 and tables.item_extract.count() == 1
