"""End-to-end jobs: metering report, restart after a stop, billing resume and the daily refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargewise.plans import loads
from tests.builders import billing_line, capacity, page, usage, workspace, write_tables

UTC = dt.timezone.utc
R1 = dt.datetime(2025, 3, 20, 12, tzinfo=UTC)
R2 = dt.datetime(2025, 3, 31, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("jobs"))
    use, store_rows = [], []
    for d in range(1, 31):
        day = dt.date(2025, 3, d)
        landed = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2), tzinfo=UTC)
        use.append(usage("i1", day, "Report View", float(d), landed=landed))
        store_rows.append(("W1", "C1", "Lake", "Lake-Lake Storage", "Lake Storage", dt.datetime.combine(day, dt.time()),
                           1.0, float(d), landed))
    lines = [billing_line(20250301 + d, "capa", "BI Usage CU", "g1", 1.0, 2.0,
                          pulled=dt.datetime(2025, 3, 1, 6, tzinfo=UTC) + dt.timedelta(days=d)) for d in range(30)]
    # Each day is first pulled unfinished on the day itself; the 20th is pulled again (final) on the 21st.
    lines.append(billing_line(20250320, "capa", "BI Usage CU", "g1", 9.0, 2.0,
                              pulled=dt.datetime(2025, 3, 21, 6, tzinfo=UTC)))
    return write_tables(
        spark, folder,
        capacity_extract=[capacity("C1", "capa", at=dt.datetime(2025, 3, 1, tzinfo=UTC))],
        workspace_extract=[workspace("W1", "ws", "C1", at=dt.datetime(2025, 3, 1, tzinfo=UTC))],
        item_extract=[("i1", "ws", "Report", "r", "C1", "W1")],
        usage_extract=use, storage_extract=store_rows, billing_lines=lines,
        meter_pages=[(1, "u", dt.datetime(2025, 3, 1, tzinfo=UTC),
                      page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"]]))],
        meter_overrides=[("Lake Storage", "Lake Data Stored")])


def test_metering_report(spark, tables, scratch):
    report = {r.table_name: r for r in loads.load_metering(spark, tables, run_at=R2, store_dir=scratch).collect()}
    assert list(report) == ["capacities", "workspaces", "usage_fact", "storage_fact"]
    assert (report["capacities"].rows_written, report["workspaces"].rows_written) == (1, 1)
    u = report["usage_fact"]
    assert (u.rows_written, u.first_day, u.last_day) == (29, dt.date(2025, 3, 2), dt.date(2025, 3, 30))
    assert report["capacities"].first_day is None
    again = {r.table_name: r.rows_written for r in loads.load_metering(spark, tables, run_at=R2,
                                                                       store_dir=scratch).collect()}
    assert again["usage_fact"] == 0 and again["storage_fact"] == 0


def test_restart_after_a_stop(spark, tables, scratch):
    # The first run stops after the snapshots, so the usage fact starts from R2's own fallback mark.
    out = loads.resume_metering_load(spark, tables, first_run_at=R1, run_at=R2, store_dir=scratch,
                                     stop_after="workspaces")
    days = sorted(r.Date for r in out.collect())
    assert days == [dt.date(2025, 3, d) for d in range(2, 31)]
    # A full first run at R1 falls back to R1 - 30, so it also holds 03-01; R2 continues from 03-19.
    full = loads.resume_metering_load(spark, tables, first_run_at=R1, run_at=R2, store_dir=scratch + "/b")
    assert sorted(r.Date for r in full.collect()) == [dt.date(2025, 3, d) for d in range(1, 31)]


def test_billing_resume_never_rereads_a_stored_day(spark, tables, scratch):
    out = loads.resume_billing_load(spark, tables, first_run_at=R1, run_at=R2, store_dir=scratch)
    by_day = {r.UsageDate: r.PreTaxCost for r in out.collect()}
    assert by_day[dt.date(2025, 3, 20)] == 1.0
    assert max(by_day) == dt.date(2025, 3, 30) and min(by_day) == dt.date(2025, 3, 1)
    assert len(by_day) == out.count()


def test_refresh_report_and_empty_billing_window(spark, tables, scratch):
    first = {r.table_name: (r.mode, r.rows_written) for r in loads.daily_refresh(spark, tables, run_at=R2,
                                                                                 store_dir=scratch).collect()}
    assert list(first) == ["mapping", "meters", "calendar", "capacities", "workspaces", "usage_fact",
                           "storage_fact", "billing_fact"]
    assert first["mapping"] == ("overwrite", 2) and first["calendar"] == ("overwrite", 365)
    assert first["billing_fact"][0] == "append" and first["billing_fact"][1] > 0
    billed = spark.read.parquet(scratch + "/billing_fact").count()
    # The first refresh stored through the 30th, so a second one on the 30th has an empty billing window.
    assert spark.read.parquet(scratch + "/billing_fact").agg(F.max("UsageDate")).first()[0] == dt.date(2025, 3, 30)
    second = {r.table_name for r in loads.daily_refresh(spark, tables, run_at=dt.datetime(2025, 3, 30, 12, tzinfo=UTC),
                                                        store_dir=scratch).collect()}
    assert "billing_fact" not in second and "usage_fact" in second
    assert spark.read.parquet(scratch + "/billing_fact").count() == billed
