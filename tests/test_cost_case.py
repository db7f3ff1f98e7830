"""A hand-computed allocation case: every expected number is worked out by hand."""

import datetime as dt

import pytest

from chargewise.plans import billing, costs, model_queries
from tests.builders import billing_line, capacity, page, usage, workspace, write_tables

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


@pytest.fixture(scope="module")
def case_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cost_case"))
    pages = [(1, "https://docs.example.test/ops", dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), page(
        [["Operation", "Billing meter"], ["Report View", "BI Usage CU"], ["Notebook Run", "Spark Usage CU"],
         ["Lake Storage", "Lake Data Stored"]]))]
    return write_tables(
        spark, folder,
        capacity_extract=[capacity("C1", "capa"), capacity("C2", "capb", region="south")],
        workspace_extract=[workspace("W1", "ws one", "C1"), workspace("W2", "ws two", "C1"),
                           workspace("W3", "ws three", "C2")],
        item_extract=[("a", "ws one", "Report", "a", "C1", "W1"), ("b", "ws two", "Report", "b", "C1", "W2"),
                      ("c", "ws three", "Notebook", "c", "C2", "W3"), ("d", "ws one", "Notebook", "d", "C2", "W1")],
        usage_extract=[usage("a", D1, "Report View", 7200.0), usage("b", D1, "report-view", 3600.0),
                       usage("c", D1, "Notebook Run", 18000.0), usage("a", D2, "Report View", 3600.0),
                       usage("a", D1, "Mystery Op", 3600.0), usage("d", D1, "Notebook Run", 3600.0)],
        storage_extract=[("W1", "C1", "Lake", "Lake-Lake Storage", "Lake Storage", dt.datetime(2025, 3, 1), 1.0, 60.0,
                          dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)),
                         ("W2", "C1", "Lake", "Lake-Lake Storage", "Lake Storage", dt.datetime(2025, 3, 1), 1.0, 30.0,
                          dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc))],
        billing_lines=[billing_line(20250301, "capa", "BI Usage CU", "g1", 0.36, 2.0),
                       billing_line(20250301, "capa", "BI Usage CU", "g2", 2.00, 9.0),
                       billing_line(20250301, "capb", "Spark Usage CU", "g3", 1.50, 6.0),
                       billing_line(20250301, "capa", "Lake Data Stored", "g4", 0.07, 3.0),
                       billing_line(20250302, "capa", "BI Usage CU", "g1", 0.0, 0.0),
                       billing_line(20250301, "capa", "Orphan Meter", "g5", 5.00, 10.0)],
        meter_pages=pages,
        meter_overrides=[],
    )


def _total(df, col):
    return sum(r[col] for r in df.collect())


def test_compute_cost_total_and_rows(spark, case_dir):
    out = {(r.CapacityName, r.WorkspaceName, r.billing_meter_cleaned): r.compute_cost
           for r in costs.compute_cost(spark, case_dir).collect()}
    assert out[("capa", "ws one", "biusagecu")] == pytest.approx(0.4444)
    assert out[("capa", "ws two", "biusagecu")] == pytest.approx(0.2222)
    assert out[("capb", "ws three", "sparkusagecu")] == pytest.approx(1.25)
    assert sum(out.values()) == pytest.approx(1.9166)


def test_direct_path_prices_moved_workspace(spark, case_dir):
    assert _total(costs.compute_cost_direct(spark, case_dir), "compute_cost") == pytest.approx(2.1666)


def test_guid_slices_do_not_add_up(spark, case_dir):
    out = {r.ResourceGuid: r.compute_cost for r in costs.compute_cost_by_resource_guid(spark, case_dir).collect()}
    assert out == pytest.approx({"g1": 0.54, "g2": 0.6666, "g3": 1.25})


def test_storage_cost(spark, case_dir):
    out = {r.WorkspaceName: r.storage_cost for r in costs.storage_cost(spark, case_dir).collect()}
    assert out == pytest.approx({"ws one": 0.046667, "ws two": 0.023333}, abs=1e-6)


def test_item_cost_uses_unrounded_rate(spark, case_dir):
    assert _total(costs.item_cost(spark, case_dir), "item_cost") == pytest.approx(1.916667, abs=1e-6)


def test_billed_total(spark, case_dir):
    assert _total(billing.daily_billing(spark, case_dir), "PreTaxCost") == pytest.approx(8.93)


def test_what_the_bill_leaves_unallocated(spark, case_dir):
    out = {(r.UsageDate, r.ResourceName, r.Meter_cleaned): (r.billed, r.allocated, r.unallocated) for r in billing.unallocated_bill(spark, case_dir).collect()}
    want = {(D1, "capa", "biusagecu"): (2.36, 0.6666, 1.6934), (D1, "capa", "lakedatastored"): (0.07, 0.07, 0.0), (D1, "capa", "orphanmeter"): (5.0, 0.0, 5.0),
            (D1, "capb", "sparkusagecu"): (1.5, 1.25, 0.25), (D2, "capa", "biusagecu"): (0.0, 0.0, 0.0)}
    assert set(out) == set(want) and all(out[k] == pytest.approx(want[k], abs=1e-9) for k in want)
    covered = {r.ResourceName: (r.billed, r.allocated, r.coverage) for r in billing.allocation_coverage(spark, case_dir).collect()}
    assert covered["capa"] == pytest.approx((7.43, 0.7366, 0.7366 / 7.43)) and covered["capb"] == pytest.approx((1.5, 1.25, 1.25 / 1.5))


def test_monthly_rates(spark, case_dir):
    out = {(r.ResourceName, r.Meter_cleaned): (r.days, r.min_rate, r.max_rate, r.mean_rate, r.rate_changes)
           for r in billing.meter_rate_summary(spark, case_dir).collect()}
    assert out[("capa", "biusagecu")] == pytest.approx((1, 2 / 9, 2 / 9, 2 / 9, 0)) and len(out) == 4


def test_usage_slices_add_up(spark, case_dir):
    total = _total(costs.compute_cost(spark, case_dir), "compute_cost")
    for query, col in ((costs.compute_cost_by_day, "compute_cost"), (costs.compute_cost_by_item_kind, "compute_cost"),
                       (costs.compute_cost_by_region, "compute_cost"), (costs.priced_usage, "cost")):
        assert _total(query(spark, case_dir), col) == pytest.approx(total)


def test_orphans_reported(spark, case_dir):
    rows = {(r.relationship, r.kind, r.key_value) for r in model_queries.relationship_violations(spark, case_dir).collect()}
    assert ("usage_mapping", "orphan", "mysteryop") in rows
    assert ("usage_workspaces", "orphan", "C2-W1") in rows
    assert ("billing_meters", "orphan", "orphanmeter") in rows


def test_facts_side_by_side(spark, case_dir):
    out = {(r.Date, r.capacityId, r.CapacityName): (r.cu_hours, r.static_gb, r.billed_cost) for r in model_queries.drill_across(spark, case_dir).collect()}
    want = {(D1, "C1", "capa"): (4.0, 90.0, 7.43), (D1, "C2", "capb"): (5.0, None, 1.5), (D2, "C1", "capa"): (1.0, None, 0.0)}
    assert set(out) == set(want) and all(out[k] == pytest.approx(want[k]) for k in want)


def test_operations_select_billing_lines(spark, case_dir):
    chosen = lambda *ops: sorted((r.UsageDate, r.ResourceName, r.ResourceGuid, r.PreTaxCost)
                                 for r in model_queries.cross_filter_operations(spark, case_dir, ops).collect())
    assert chosen("Notebook Run") == [(D1, "capb", "g3", 1.5)]
    assert chosen("report view", "REPORT-VIEW") == [(D1, "capa", "g1", 0.36), (D1, "capa", "g2", 2.0), (D2, "capa", "g1", 0.0)]
    assert chosen("Mystery Op") == []


def test_a_lower_rate_line_changes_no_cost(spark, case_dir, tmp_path):
    from chargewise.sources.extracts import Tables
    from tests.builders import billing_line
    folder = str(tmp_path)
    raw = Tables(spark, case_dir)
    for name in ("capacity_extract", "workspace_extract", "item_extract", "usage_extract", "storage_extract",
                 "meter_pages", "meter_overrides", "billing_lines"):
        df = getattr(raw, name)
        if name == "billing_lines":
            df = df.unionByName(spark.createDataFrame(
                [billing_line(20250301, "capa", "BI Usage CU", "g7", 0.01, 9.0)], df.schema))
        df.write.parquet(f"{folder}/{name}.parquet")
    assert _total(costs.compute_cost(spark, folder), "compute_cost") == pytest.approx(1.9166)

