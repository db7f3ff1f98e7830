"""Rows of HTML tables on fetched pages, as a distributed job.

Pages are spread over tasks by Spark; each task walks its pages with the
standard-library HTML tokenizer (entities decoded, tags stripped) and emits
one row per table row.  Nested tables keep their own rows.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's parser to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "page_id bigint, table_idx int, row_idx int, cells array<string>"


class _TableRowParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[int, int, list[str]]] = []
        self._tables = 0
        # One frame per open table: [table_idx, next_row_idx, cells or None, cell text or None]
        self._open: list[list] = []

    def _end_cell(self, frame):
        if frame[3] is not None:
            frame[2].append("".join(frame[3]).strip())
            frame[3] = None

    def _end_row(self, frame):
        self._end_cell(frame)
        if frame[2] is not None:
            self.rows.append((frame[0], frame[1], frame[2]))
            frame[1] += 1
            frame[2] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open.append([self._tables, 0, None, None])
            self._tables += 1
            return
        if not self._open:
            return
        frame = self._open[-1]
        if tag == "tr":
            self._end_row(frame)
            frame[2] = []
        elif tag in ("td", "th"):
            if frame[2] is None:
                frame[2] = []
            self._end_cell(frame)
            frame[3] = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        frame = self._open[-1]
        if tag == "table":
            self._end_row(frame)
            self._open.pop()
        elif tag == "tr":
            self._end_row(frame)
        elif tag in ("td", "th"):
            self._end_cell(frame)

    def handle_data(self, data):
        for frame in self._open:
            if frame[3] is not None:
                frame[3].append(data)

    def close(self):
        super().close()
        while self._open:
            self._end_row(self._open.pop())


def table_rows_of(html: str) -> list[tuple[int, int, list[str]]]:
    """(table_idx, row_idx, cells) of every table row of one page."""
    parser = _TableRowParser()
    parser.feed(html or "")
    parser.close()
    return parser.rows


def _rows_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for table_idx, row_idx, cells in table_rows_of(html):
                out.append((page_id, table_idx, row_idx, cells))
        yield pd.DataFrame(out, columns=["page_id", "table_idx", "row_idx", "cells"])


def html_table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """page_id, table_idx, row_idx, cells for every <tr> of every page."""
    return pages.select(pages[id_col].cast("bigint").alias("page_id"), pages[html_col].alias("html")) \
        .mapInPandas(_rows_of_pages, ROW_SCHEMA)
