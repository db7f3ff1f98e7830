"""Reference SQL (DuckDB dialect) stating what some queries return.

Each query's statement is the file `sql/<query>.sql` beside this module.  A
file whose first line is `-- over model_views` continues the shared WITH
clause in `sql/model_views.sql` (facts, snapshots, mapping, rates and links
derived from the landing tables): it starts with further CTEs (`, name AS
(...)`) or directly with the final SELECT.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
MARKER = "-- over model_views"


def reference_sql(name: str) -> str | None:
    """The reference statement of a query, or None when it has none."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    head, _, rest = path.read_text().partition("\n")
    if head.strip() == MARKER:
        return (SQL_DIR / "model_views.sql").read_text().rstrip() + "\n" + rest
    return path.read_text()
