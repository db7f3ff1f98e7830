"""Small landing tables written by the tests themselves; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from chargewise import schemas

UTC = dt.timezone.utc
EXTRACTED = dt.datetime(2025, 3, 31, 6, 0, tzinfo=UTC)
RESOURCE = "/subscriptions/s/resourceGroups/g/providers/p/capacities/{}"


def write_tables(spark, folder: str, **tables) -> str:
    """Write each named landing table (list of tuples) under its declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder


def page(*tables: list[list[str]]) -> str:
    """An HTML page holding the given tables (first row as header cells)."""
    parts = ["<html><body><h1>Operations</h1>"]
    for t in tables:
        parts.append("<table>")
        for i, row in enumerate(t):
            tag = "th" if i == 0 else "td"
            parts.append("<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in row) + "</tr>")
        parts.append("</table>")
    parts.append("</body></html>")
    return "".join(parts)


def capacity(cid: str, name: str, region: str = "north-a", at=EXTRACTED):
    return (cid, 1, 1, "Capacity", 8, 64, None, 0, region, name, "C8", dt.datetime(2024, 1, 1), "o@example.test", at)


def workspace(wid: str, name: str, cap: str | None, at=EXTRACTED, state: str = "Active"):
    return (wid, wid.upper(), name, cap, state, at)


def billing_line(day: int, cap_name: str, meter: str, guid: str, cost: float, qty: float,
                 pulled=dt.datetime(2025, 3, 31, 6, 0, tzinfo=UTC), sub: str = "s1",
                 rtype: str = "Example.Analytics/capacities", currency: str = "USD"):
    return (sub, rtype, day, RESOURCE.format(cap_name), meter, guid, "Compute", currency, cost, qty, pulled)


def usage(item: str, day: dt.date, op: str, cu: float | None, dur: float | None = 1.0, minute: int = 0,
          landed=dt.datetime(2025, 3, 31, 6, 0, tzinfo=UTC)):
    return (item, dt.datetime.combine(day, dt.time(12, minute)), op, cu, dur, landed)
