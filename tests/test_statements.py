"""Statements, corrections and repairs against results worked out by hand."""

import datetime as dt
import os

from chargewise.plans import billing, capacity_use, loads, repair, statements, usage as usage_plans
from chargewise.sources import store
from tests.builders import billing_line, capacity, page, usage, workspace, write_tables
from tests.support import row_differences, spark_rows

UTC = dt.timezone.utc
JAN, FEB, MAR = dt.date(2025, 1, 15), dt.date(2025, 2, 15), dt.date(2025, 3, 15)
PAGE = page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"], ["Lake Storage", "Lake Data Stored"]])


def at(month, day, hour=0):
    return dt.datetime(2025, month, day, hour, tzinfo=UTC)


def landing(spark, folder, **tables):
    """Tables with one page, one workspace on one capacity and one item, unless others are given."""
    given = {
        "capacity_extract": [capacity("C1", "capa")], "workspace_extract": [workspace("W1", "one", "C1")],
        "item_extract": [("a", "one", "Report", "a", "C1", "W1")], "usage_extract": [], "storage_extract": [], "billing_lines": [],
        "meter_pages": [(1, "u", at(1, 1), PAGE)], "meter_overrides": [], **tables}
    return write_tables(spark, folder, **given)


def test_statements_add_up_to_the_bill(spark, scratch):
    tables = landing(
        spark, scratch, workspace_extract=[workspace("W1", "one", "C1"), workspace("W2", "two", "C1")],
        item_extract=[("a", "one", "Report", "a", "C1", "W1"), ("b", "two", "Report", "b", "C1", "W2")],
        usage_extract=[usage("a", JAN, "Report View", 3 * 3600.0), usage("b", JAN, "Report View", 3600.0)],
        billing_lines=[billing_line(20250115, "capa", "BI Usage CU", "g", 10.0, 10.0), billing_line(20250115, "capa", "Idle CU", "g", 2.0, 1.0),
                       billing_line(20250215, "capa", "BI Usage CU", "g", 5.0, 5.0), billing_line(20250115, "other", "BI Usage CU", "g", 7.0, 7.0)])
    found = {(r.CapacityName, r.WorkspaceName, r.Month): (r.direct_cost, r.shared_cost, r.total_cost)
             for r in statements.full_bill_chargeback(spark, tables).collect()}
    assert found == {("capa", "one", 1): (3.0, 6.0, 9.0), ("capa", "two", 1): (1.0, 2.0, 3.0), ("capa", None, 2): (0.0, 5.0, 5.0),
                     ("other", None, 1): (0.0, 7.0, 7.0)}


def test_closed_months_are_corrected_for_late_rows_and_restated_bills(spark, scratch):
    in_time = at(2, 1)
    rows = [usage("a", JAN, "Report View", 3600.0, landed=in_time), usage("a", JAN, "Report View", 3600.0, landed=at(2, 20)),
            usage("a", JAN, "Report View", 7200.0, minute=5, landed=at(2, 4)), usage("a", FEB, "Report View", 3600.0, landed=at(2, 16))]
    tables = landing(
        spark, scratch, usage_extract=rows,
        billing_lines=[billing_line(20250115, "capa", "BI Usage CU", "g", 1.0, 1.0, pulled=in_time),
                       billing_line(20250215, "capa", "BI Usage CU", "g", 1.0, 1.0, pulled=at(3, 3, 23)),
                       billing_line(20250215, "capa", "BI Usage CU", "g", 4.0, 1.0, pulled=at(3, 4))])
    found = {r.Month: (r.issued_cost, r.current_cost, r.adjustment) for r in statements.month_close_adjustments(spark, tables).collect()}
    # January: two more hours landed at the very close; February: the rate went from 1 to 4 after it.
    assert found == {1: (1.0, 3.0, 2.0), 2: (1.0, 4.0, 3.0)}
    quiet = landing(spark, scratch + "/quiet", usage_extract=rows[:2], billing_lines=[billing_line(20250115, "capa", "BI Usage CU", "g", 1.0, 1.0, pulled=in_time)] * 2)
    assert [r.adjustment for r in statements.month_close_adjustments(spark, quiet).collect()] == [0.0]


def test_cost_change_splits_into_use_and_price(spark, scratch):
    apr = dt.date(2025, 4, 2)
    tables = landing(
        spark, scratch, usage_extract=[usage("a", JAN, "Report View", 2 * 3600.0), usage("a", FEB, "Report View", 3 * 3600.0), usage("a", apr, "Report View", 3600.0)],
        billing_lines=[billing_line(20250115, "capa", "BI Usage CU", "g", 1.0, 1.0), billing_line(20250215, "capa", "BI Usage CU", "g", 1.5, 1.0),
                       billing_line(20250402, "capa", "BI Usage CU", "g", 2.0, 1.0)])
    found = {r.Month: (r.previous_cost, r.cost, r.usage_effect, r.price_effect) for r in statements.cost_change_drivers(spark, tables).collect()}
    assert found == {2: (2.0, 4.5, 1.0, 1.5), 3: (4.5, 0.0, -4.5, 0.0), 4: (0.0, 2.0, 2.0, 0.0)}


def test_a_moved_workspace_is_charged_to_both_capacities(spark, scratch):
    first, moved = at(1, 10), at(1, 20, 23)
    tables = landing(
        spark, scratch, capacity_extract=[capacity("C1", "capa", at=first), capacity("C2", "capb", at=first), capacity("C2", "new name", at=at(2, 1))],
        workspace_extract=[workspace("W1", "one", "C1", at=first), workspace("W1", "renamed", "C2", at=moved), workspace("W2", "gone", "C1", at=first)],
        item_extract=[("a", "one", "Report", "a", "C1", "W1"), ("b", "gone", "Report", "b", "C1", "W2")],
        usage_extract=[usage("a", dt.date(2025, 1, d), "Report View", 3600.0) for d in (5, 19, 20, 21)] + [usage("b", dt.date(2025, 1, 21), "Report View", 3600.0)],
        billing_lines=[billing_line(20250100 + d, c, "BI Usage CU", "g", r, 1.0) for d in (5, 19, 20, 21) for c, r in (("capa", 1.0), ("capb", 10.0))])
    found = {(r.CapacityName, r.WorkspaceName): r.total_cost for r in statements.chargeback_by_hosting_capacity(spark, tables).collect()}
    assert found == {("capa", "renamed"): 2.0, ("new name", "renamed"): 20.0, ("capa", "gone"): 1.0}


def test_report_tells_a_missing_region_from_a_subtotal(spark, scratch):
    tables = landing(
        spark, scratch, capacity_extract=[capacity("C1", "capa", region=None), capacity("C2", "capb")],
        workspace_extract=[workspace("W1", "one", "C1"), workspace("W2", "one", "C1"), workspace("W3", "three", "C2")],
        item_extract=[(i, "x", "Report", i, c, w) for i, c, w in (("a", "C1", "W1"), ("b", "C1", "W2"), ("c", "C2", "W3"))],
        usage_extract=[usage(i, JAN, "Report View", 3600.0) for i in "abc"],
        billing_lines=[billing_line(20250115, c, "BI Usage CU", "g", 1.0, 1.0) for c in ("capa", "capb")])
    rows = statements.chargeback_report(spark, tables).collect()
    assert [(r.total_cost, r.workspaces) for r in rows if r.level == 0] == [(3.0, 3)]
    assert sorted((r.region or "", r.total_cost, r.workspaces) for r in rows if r.level == 2) == [("", 2.0, 2), ("north-a", 1.0, 1)]
    assert all(sum(r.total_cost for r in rows if r.level == level) == 3.0 for level in range(6))
    assert statements.chargeback_report(spark, landing(spark, scratch + "/none")).count() == 0


def test_accruals_take_the_last_earlier_rate(spark, scratch):
    days = [dt.date(2025, 1, d) for d in (1, 3, 5)]
    tables = landing(
        spark, scratch, usage_extract=[usage("a", d, "Report View", 3600.0) for d in days],
        billing_lines=[billing_line(20250102, "capa", "BI Usage CU", "g", 1.0, 1.0), billing_line(20250104, "capa", "BI Usage CU", "g", 2.0, 1.0),
                       billing_line(20250106, "capa", "BI Usage CU", "g", 9.0, 1.0)])
    found = {r.Date.day: r.accrued_cost for r in statements.accrue_unbilled_cost(spark, tables).collect()}
    assert found == {1: None, 3: 1.0, 5: 2.0}


def test_a_changed_page_moves_cost_between_meters(spark, scratch):
    old = page([["Operation", "Billing meter"], ["Report View", "Old CU"], ["Same", "BI Usage CU"]])
    new = page([["Operation", "Billing meter"], ["Report-View", "BI Usage CU"], ["same", "BI Usage CU"], ["Added", "BI Usage CU"]])
    tables = landing(
        spark, scratch, meter_pages=[(1, "u", at(1, 1), old), (2, "u", at(1, 2), new), (3, "v", at(1, 1), PAGE.replace("Report View", "Other"))],
        usage_extract=[usage("a", JAN, "Report View", 3600.0)],
        billing_lines=[billing_line(20250115, "capa", "BI Usage CU", "g", 3.0, 1.0), billing_line(20250115, "capa", "Old CU", "g", 1.0, 1.0)])
    found = {r.operation_cleaned: (r.old_meters, r.new_meters, r.old_cost, r.new_cost) for r in statements.mapping_change_impact(spark, tables).collect()}
    assert found == {"reportview": (["oldcu"], ["biusagecu"], 1.0, 3.0), "added": ([], ["biusagecu"], 0.0, 0.0)}


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_repair_rewrites_only_changed_days(spark, scratch):
    early, late = at(3, 20), at(3, 25)
    quiet = dt.date(2025, 3, 16)
    tables = landing(
        spark, scratch + "/in",
        usage_extract=[usage("a", MAR, "Report View", 1.0, landed=early), usage("a", quiet, "Report View", 5.0, landed=early),
                       usage("a", MAR, "Report View", 2.0, minute=5, landed=late), usage("a", MAR, "Report View", 1.0, landed=late)],
        storage_extract=[("W1", "C1", "Lake", "k", "Lake Storage", dt.datetime(2025, 3, 15), 1.0, 60.0, early)] * 2
        + [("W1", "C1", "Lake", "k", "Lake Storage", dt.datetime(2025, 3, 15), 1.0, 60.0, late)],
        billing_lines=[billing_line(20250315, "capa", "BI Usage CU", "g", 1.0, 1.0, pulled=early), billing_line(20250316, "capa", "BI Usage CU", "g", 1.0, 1.0, pulled=early),
                       billing_line(20250315, "capa", "BI Usage CU", "g", 3.0, 1.0, pulled=late), billing_line(20251399, "capa", "BI Usage CU", "g", 3.0, 1.0, pulled=late)])
    folder = scratch + "/model"
    loads.Store(spark, folder)
    first = repair.repair_changed_days(spark, tables, since=early, run_at=early, store_dir=folder)
    assert first.count() == 0
    before = _files(folder)
    changed = repair.repair_changed_days(spark, tables, since=early, run_at=late, store_dir=folder)
    assert {tuple(r) for r in changed.collect()} == {
        ("usage", MAR, 1, 1, 1.0, 3.0), ("storage", MAR, 1, 1, 60.0, 60.0), ("billing", MAR, 1, 1, 1.0, 3.0)}
    assert {f for f in before if "2025-03-16" in f} <= _files(folder)
    for name, query in (("usage", usage_plans.daily_usage), ("storage", usage_plans.daily_storage), ("billing", billing.daily_billing)):
        columns, rows = spark_rows(query(spark, tables))
        assert row_differences(rows, spark_rows(spark.read.parquet(f"{folder}/{name}_fact").select(*columns))[1]) == []
    again = repair.repair_changed_days(spark, tables, since=early, run_at=late, store_dir=folder)
    assert all(r.rows_before == r.rows_after and r.value_before == r.value_after for r in again.collect())


def test_the_mark_ignores_emptied_and_missing_days(spark, scratch):
    day = dt.date(2025, 3, 1)
    rows = spark.createDataFrame([(day, 1), (day + dt.timedelta(days=1), 2), (None, 3)], "Date date, v int")
    store.append_fact(spark, rows, scratch + "/fact", "Date")
    assert store.latest_day(spark, scratch + "/fact", "Date") == day + dt.timedelta(days=1)
    store.replace_days(spark, rows.filter("v < 0"), scratch + "/fact", "Date", days=[day + dt.timedelta(days=1)])
    assert store.latest_day(spark, scratch + "/fact", "Date") == day
    assert store.latest_day(spark, scratch + "/none", "Date") is None
    assert sorted(r.v for r in store.read_table(spark, scratch + "/fact", rows.schema).collect()) == [1, 3]


def test_a_restated_body_replaces_the_earlier_one(spark, scratch):
    def body(cost, resource):
        # Made up for the test: one line a body.
        return ('{"properties": {"columns": [{"name": "PreTaxCost"}, {"name": "UsageQuantity"}, {"name": "UsageDate"}, {"name": "ResourceId"}, {"name": "Meter"}],'
                f' "rows": [[{cost}, 2, 20250315, {resource}, "BI Usage CU"]]}}}}')

    path = '"/subscriptions/s/resourceGroups/g/providers/p/capacities/capa"'
    write_tables(spark, scratch, billing_responses=[(1, at(3, 16), body(10, path)), (2, at(3, 17), body(14, path)), (3, at(3, 16), body(1, "null")), (4, at(3, 18), body(2, "null"))])
    found = {r.ResourceName: r.PreTaxCost for r in loads.load_billing_from_responses(spark, scratch).collect()}
    assert found == {"capa": 14.0, None: 2.0}


def test_rolling_items_come_from_merged_summaries(spark, scratch):
    days = [dt.date(2025, 3, d) for d in (1, 2, 5)]
    used = [(f"i{k}", d) for n, d in enumerate(days) for k in range(n * 2000, n * 2000 + 3000)]
    items = [(f"i{k}", "w", "Report", "r", "C1" if k % 2 else "C2", "W") for k in range(7000)]
    tables = write_tables(spark, scratch, item_extract=items, usage_extract=[usage(i, d, "x", None) for i, d in used] + [usage("unknown", dt.date(2025, 3, 6), "x", 1.0)])
    found = {(r.capacityId, r.Date.day): r for r in capacity_use.rolling_active_items(spark, tables).collect()}
    assert len(found) == 12
    for (cap, day), r in found.items():
        for span, got in ((1, r.items_1d), (7, r.items_7d), (28, r.items_28d)):
            exact = len({i for i, d in used if day - span < d.day <= day and int(i[1:]) % 2 == (cap == "C1")})
            assert abs(got - exact) <= max(0.05 * exact, 1 if exact < 20 else 0)


def test_cost_change_drivers_price_usage_once(spark, sf_dir):
    # Months are compared on their kept sums, not on usage priced again.
    assert not [f for f in statements.cost_change_drivers(spark, sf_dir).inputFiles() if "usage_extract" in f]
