"""HTML table extraction and header promotion."""

from chargewise.operators.mapping import promote_header
from chargewise.sources.html_tables import html_table_rows, table_rows_of

# Made-up documentation page for the test: two tables with different column
# orders, a link and an entity inside cells, a short row, a repeated row, a
# nested table and a table with neither expected header.
PAGE = """<html><body>
<table><tr><th>Operation</th><th>Billing meter</th></tr>
<tr><td><a href="/x">Report View</a></td><td>BI Usage CU</td></tr>
<tr><td>Import &amp; Export</td><td> Data Movement CU </td></tr>
<tr><td>Report View</td><td>BI Usage CU</td></tr>
<tr><td>Short</td></tr></table>
<table><tr><th>Billing meter</th><th>Type</th><th>Operation</th></tr>
<tr><td>Spark CU</td><td>Background</td><td>Notebook Run<table><tr><td>inner</td></tr></table></td></tr></table>
<table><tr><th>Setting</th><th>Limit</th></tr><tr><td>Max</td><td>10</td></tr></table>
</body></html>"""


def test_rows_cells_and_nesting():
    rows = table_rows_of(PAGE)
    by_table = {}
    for t, r, cells in rows:
        by_table.setdefault(t, []).append((r, cells))
    assert [t for t in sorted(by_table)] == [0, 1, 2, 3]
    assert by_table[0][1] == (1, ["Report View", "BI Usage CU"])
    assert by_table[0][2] == (2, ["Import & Export", "Data Movement CU"])
    assert by_table[0][4] == (4, ["Short"])
    # The nested table is table 2 (opening tag order) and keeps its own row.
    assert by_table[2] == [(0, ["inner"])]
    assert by_table[1][1] == (1, ["Spark CU", "Background", "Notebook Runinner"])
    assert table_rows_of("<html><p>No tables here.</p></html>") == []


def test_distributed_extraction_and_header_promotion(spark):
    pages = spark.createDataFrame([(7, PAGE), (8, "<p>none</p>")], "page_id bigint, html string")
    rows = html_table_rows(pages)
    assert rows.count() == 5 + 2 + 1 + 2
    got = {(r.table_idx, r.row_idx): (r.operation, r.billing_meter) for r in promote_header(rows).collect()}
    assert got[(0, 1)] == ("Report View", "BI Usage CU")
    assert got[(0, 4)] == ("Short", None)
    assert got[(1, 1)] == ("Notebook Runinner", "Spark CU")
    assert got[(3, 1)] == (None, None)


def test_overrides_sharing_a_key_fail_only_where_they_replace_a_row(spark, scratch):
    import datetime as dt

    import pytest

    from chargewise.plans.mapping import build_mapping
    from tests.builders import page, write_tables
    tables = write_tables(
        spark, scratch + "/in",
        meter_pages=[(1, "u", dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
                      page([["Operation", "Billing meter"], ["Report View", "BI Usage CU"]]))],
        meter_overrides=[("Stream Ingest", "Stream CU"), ("Stream-Ingest", "Lake CU"), (None, "BI Usage CU"),
                         (None, "BI Usage CU")])
    rows = build_mapping(spark, tables, store_dir=scratch + "/model").collect()
    assert sorted((r.operation or "", r.billing_meter) for r in rows) == [
        ("", "BI Usage CU"), ("Report View", "BI Usage CU"), ("Stream Ingest", "Stream CU"), ("Stream-Ingest", "Lake CU")]
    write_tables(spark, scratch + "/in", meter_overrides=[("Report View", "Stream CU"), ("report view", "Lake CU")])
    with pytest.raises(ValueError, match="reportview"):
        build_mapping(spark, tables, store_dir=scratch + "/model")
