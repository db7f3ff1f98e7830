"""Streaming ingest ends where the batch build does, across micro-batches and restarts."""

import datetime as dt
import pathlib

from chargewise import schemas
from chargewise.plans import billing, costs
from chargewise.plans import usage as usage_queries
from chargewise.streaming import ingest
from tests.builders import billing_line, capacity, page, usage, workspace, write_tables
from tests.support import row_differences

UTC = dt.timezone.utc


def _land(spark, folder, name, rows):
    """Append one landing file of a table folder (one file per pull)."""
    spark.createDataFrame(rows, schemas.RAW[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _usage_batches():
    day = dt.date(2025, 3, 1)
    first = [usage("i1", day, "Report View", 10.0, landed=dt.datetime(2025, 3, 2, tzinfo=UTC)),
             usage("i2", day, "Notebook Run", 20.0, landed=dt.datetime(2025, 3, 2, tzinfo=UTC)),
             usage("i1", day + dt.timedelta(days=1), "Report View", None, None,
                   landed=dt.datetime(2025, 3, 3, tzinfo=UTC))]
    # Repeats of a window arriving in a later batch, and a late row for the first day.
    second = [first[0][:5] + (dt.datetime(2025, 3, 4, tzinfo=UTC),),
              usage("i1", day, "Report View", 7.0, minute=30, landed=dt.datetime(2025, 3, 5, tzinfo=UTC))]
    third = [usage("ghost", day, "Report View", 1.0, landed=dt.datetime(2025, 3, 6, tzinfo=UTC)),
             second[1]]
    return first, second, third


def _same(a, b):
    cols = a.columns
    return row_differences([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*cols).collect()])


def test_usage_stream_equals_bulk_across_batches_and_restart(spark, scratch):
    folder = scratch + "/in"
    write_tables(spark, folder, item_extract=[("i1", "ws", "Report", "r", "C1", "W1"),
                                              ("i2", "ws", "Notebook", "n", "C1", "W1")])
    first, second, third = _usage_batches()
    _land(spark, folder, "usage_extract", first)
    _land(spark, folder, "usage_extract", second)
    store_dir = scratch + "/stream"
    ingest.stream_usage_ingest(spark, folder, store_dir=store_dir, max_files_per_trigger=1)
    # A restart after more rows landed picks up only the new file.
    _land(spark, folder, "usage_extract", third)
    final = ingest.stream_usage_ingest(spark, folder, store_dir=store_dir, max_files_per_trigger=1)
    assert _same(final, usage_queries.daily_usage(spark, folder)) == []
    day1 = [r for r in final.collect() if r.Date == dt.date(2025, 3, 1) and r.OperationName == "Report View"
            and r.ItemName == "r"]
    assert len(day1) == 1 and day1[0].sum_CU == 17.0


def test_a_replayed_batch_changes_nothing(spark, scratch):
    items = spark.createDataFrame([("i1", "ws", "Report", "r", "C1", "W1")], schemas.ITEM_EXTRACT)
    fs = ingest.FactStream(spark, scratch, "usage")
    handle = ingest.usage_batch_handler(spark, fs, items)
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]

    def batch(cu, *on):
        return spark.createDataFrame([usage("i1", d, "Report View", cu) for d in on], schemas.USAGE_EXTRACT).select(*schemas.USAGE_WINDOW)

    def stored():
        return {r.Date: r.sum_CU for r in spark.read.schema(schemas.USAGE_FACT).parquet(fs.fact).collect()}

    handle(batch(1.0, days[0]), 0)
    # The run stopped after one of the batch's two days was stored.
    handle(batch(10.0, days[0]), 1)
    for _ in range(2):
        handle(batch(10.0, *days), 1)
        assert stored() == {days[0]: 11.0, days[1]: 10.0}
    handle(batch(5.0, days[1]), 2)
    assert stored() == {days[0]: 11.0, days[1]: 15.0}


def test_a_batch_is_shuffled_once_for_its_sums_and_its_write(spark, monkeypatch, scratch):
    written = []
    monkeypatch.setattr(ingest.store, "by_day", lambda df, day_col: written.append(day_col) or df)
    items = spark.createDataFrame([("i1", "ws", "Report", "r", "C1", "W1"), ("i2", "ws", "Report", "r", "C1", "W1")], schemas.ITEM_EXTRACT)
    fs = ingest.FactStream(spark, scratch, "usage")
    day = dt.date(2025, 3, 1)
    rows = spark.createDataFrame([usage(i, day, "Report View", 2.0) for i in ("i1", "i2")], schemas.USAGE_EXTRACT)
    ingest.usage_batch_handler(spark, fs, items)(rows.select(*schemas.USAGE_WINDOW), 0)
    # Items of one name merge, and the rows aren't dealt by day a second time.
    assert [(r.Date, r.sum_CU) for r in spark.read.schema(schemas.USAGE_FACT).parquet(fs.fact).collect()] == [(day, 4.0)]
    assert written == []


def test_billing_stream_replaces_earlier_pulls(spark, scratch):
    folder = scratch + "/in"
    early, late = dt.datetime(2025, 3, 2, tzinfo=UTC), dt.datetime(2025, 3, 3, tzinfo=UTC)
    _land(spark, folder, "billing_lines", [billing_line(20250301, "capa", "BI Usage CU", "g1", 1.0, 2.0, pulled=early),
                                           billing_line(20250301, "capa", "Spark CU", "g2", 3.0, 2.0, pulled=early),
                                           billing_line(20251399, "capa", "BI Usage CU", "g1", 9.0, 2.0, pulled=early)])
    _land(spark, folder, "billing_lines", [billing_line(20250301, "capa", "BI Usage CU", "g1", 4.0, 2.0, pulled=late)])
    store_dir = scratch + "/stream"
    final = ingest.stream_billing_ingest(spark, folder, store_dir=store_dir, max_files_per_trigger=1)
    assert [(r.Meter, r.PreTaxCost) for r in final.collect()] == [("BI Usage CU", 4.0)]
    assert _same(final, billing.daily_billing(spark, folder)) == []
    assert spark.read.parquet(store_dir + "/billing_quarantine").count() == 1


def test_cost_stream_prices_usage_once_rates_arrive(spark, scratch):
    folder = scratch + "/in"
    day = dt.date(2025, 3, 1)
    write_tables(spark, folder,
                 item_extract=[("i1", "ws", "Report", "r", "C1", "W1")],
                 capacity_extract=[capacity("C1", "capa")],
                 workspace_extract=[workspace("W1", "ws", "C1")],
                 meter_pages=[(1, "u", dt.datetime(2025, 3, 1, tzinfo=UTC),
                               page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"]]))],
                 meter_overrides=[])
    # Usage lands first, the rate a file later, then a restated rate.
    _land(spark, folder, "usage_extract", [usage("i1", day, "Report View", 7200.0,
                                                 landed=dt.datetime(2025, 3, 2, tzinfo=UTC))])
    _land(spark, folder, "billing_lines", [billing_line(20250301, "capa", "BI Usage CU", "g1", 1.0, 5.0,
                                                        pulled=dt.datetime(2025, 3, 2, 6, tzinfo=UTC))])
    _land(spark, folder, "billing_lines", [billing_line(20250301, "capa", "BI Usage CU", "g1", 2.0, 5.0,
                                                        pulled=dt.datetime(2025, 3, 4, tzinfo=UTC))])
    final = ingest.stream_cost_updates(spark, folder, store_dir=scratch + "/stream", max_files_per_trigger=1)
    assert [(r.Date, r.CapacityName, r.compute_cost) for r in final.collect()] == [(day, "capa", 0.8)]
    assert _same(final, costs.compute_cost_by_day(spark, folder)) == []
    # What the stream remembers is usage alone, on disk; the session's settings are as before.
    state = [str(p) for p in pathlib.Path(scratch, "stream").rglob("state/*/*/*") if not p.name.startswith((".", "_"))]
    assert state and all("_usage_checkpoint" in p and not p.endswith(".delta") for p in state)
    assert all(spark.conf.get(key, None) is None for key in ingest.STATE_ON_DISK)


def test_cost_stream_takes_up_what_lands_later(spark, scratch):
    folder = scratch + "/in"
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    write_tables(spark, folder,
                 item_extract=[("i1", "ws", "Report", "r", "C1", "W1")],
                 capacity_extract=[capacity("C1", "capa")],
                 workspace_extract=[workspace("W1", "ws", "C1")],
                 meter_pages=[(1, "u", dt.datetime(2025, 3, 1, tzinfo=UTC),
                               page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"]]))],
                 meter_overrides=[])
    _land(spark, folder, "usage_extract", [usage("i1", days[0], "Report View", 7200.0)])
    _land(spark, folder, "billing_lines", [billing_line(20250300 + n, "capa", "BI Usage CU", "g1", 1.0, 5.0) for n in (1, 2)])
    ingest.stream_cost_updates(spark, folder, store_dir=scratch + "/stream")
    # Rates are known now; late usage, a repeat and a new day reprice their days alone.
    _land(spark, folder, "usage_extract", [usage("i1", days[0], "Report View", 7200.0), usage("i1", days[0], "Report View", 3600.0, minute=9),
                                           usage("i1", days[1], "Report View", 3600.0)])
    final = ingest.stream_cost_updates(spark, folder, store_dir=scratch + "/stream")
    assert {r.Date: round(r.compute_cost, 9) for r in final.collect()} == {days[0]: 0.6, days[1]: 0.2}


def test_cost_of_a_day_disappears_when_its_rate_is_restated_away(spark, scratch):
    folder = scratch + "/in"
    day = dt.date(2025, 3, 1)
    write_tables(spark, folder,
                 item_extract=[("i1", "ws", "Report", "r", "C1", "W1")],
                 capacity_extract=[capacity("C1", "capa")],
                 workspace_extract=[workspace("W1", "ws", "C1")],
                 meter_pages=[(1, "u", dt.datetime(2025, 3, 1, tzinfo=UTC),
                               page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"]]))],
                 meter_overrides=[])
    _land(spark, folder, "usage_extract", [usage("i1", day, "Report View", 3600.0,
                                                 landed=dt.datetime(2025, 3, 2, tzinfo=UTC))])
    _land(spark, folder, "billing_lines", [billing_line(20250301, "capa", "BI Usage CU", "g1", 1.0, 5.0,
                                                        pulled=dt.datetime(2025, 3, 2, 6, tzinfo=UTC))])
    # The later pull bills that day under another meter only, so nothing is priced any more.
    _land(spark, folder, "billing_lines", [billing_line(20250301, "capa", "Other CU", "g9", 1.0, 5.0,
                                                        pulled=dt.datetime(2025, 3, 4, tzinfo=UTC))])
    final = ingest.stream_cost_updates(spark, folder, store_dir=scratch + "/stream", max_files_per_trigger=1)
    assert final.count() == 0
    assert costs.compute_cost_by_day(spark, folder).count() == 0



def test_windowed_totals_close_days_and_drop_later_rows(spark, scratch):
    folder = scratch + "/in"
    write_tables(spark, folder, item_extract=[("i1", "ws", "Report", "r", "C1", "W1")])
    d1 = dt.date(2025, 3, 1)
    _land(spark, folder, "usage_extract", [usage("i1", d1, "Report View", 10.0),
                                           usage("i1", d1, "Report View", 10.0)])
    _land(spark, folder, "usage_extract", [usage("i1", d1 + dt.timedelta(days=5), "Report View", 1.0)])
    # The watermark (latest day minus 2) passed the first day; the next batch emits it.
    _land(spark, folder, "usage_extract", [usage("i1", d1 + dt.timedelta(days=6), "Report View", 1.0)])
    # Lands after the first day was emitted: dropped.
    _land(spark, folder, "usage_extract", [usage("i1", d1, "Report View", 99.0, minute=5)])
    _land(spark, folder, "usage_extract", [usage("i1", d1 + dt.timedelta(days=9), "Report View", 1.0)])
    out = {(r.Date, r.capacityId): (r.cu_seconds, r.rows) for r in ingest.stream_daily_capacity_cu(
        spark, folder, store_dir=scratch + "/stream", max_files_per_trigger=1).collect()}
    assert out[(d1, "C1")] == (10.0, 1)
    assert out[(d1 + dt.timedelta(days=5), "C1")] == (1.0, 1)


def test_storage_stream_equals_bulk(spark, scratch):
    folder = scratch + "/in"
    write_tables(spark, folder, workspace_extract=[workspace("W1", "ws one", "C1"), workspace("W2", "ws two", "C1")])
    day = dt.datetime(2025, 3, 1)
    row = ("W1", "C1", "Lake", "Lake-Lake Storage", "Lake Storage", day, 24.0, 1.0,
           dt.datetime(2025, 3, 2, tzinfo=UTC))
    _land(spark, folder, "storage_extract", [row, ("W2",) + row[1:]])
    # A repeat that lands a day later, a late row for the same day and a row with both values missing.
    _land(spark, folder, "storage_extract", [row[:8] + (dt.datetime(2025, 3, 3, tzinfo=UTC),),
                                             row[:4] + ("Lake Soft Delete Storage", day, 2.0, 0.5,
                                                        dt.datetime(2025, 3, 4, tzinfo=UTC)),
                                             row[:6] + (None, None, dt.datetime(2025, 3, 4, tzinfo=UTC))])
    final = ingest.stream_storage_ingest(spark, folder, store_dir=scratch + "/stream", max_files_per_trigger=1)
    assert final.count() == 3
    assert _same(final, usage_queries.daily_storage(spark, folder)) == []
