"""Fetched HTML pages as table-row and anchor records.

Spark's ``xpath`` needs well-formed XML and fails on ordinary HTML, so pages
are read by the standard library's ``html.parser`` inside ``mapInPandas``: each
task streams Arrow batches of pages and emits generic records.  Nothing
site-specific happens here; every extraction rule is a column expression over
these records.

* ``page_rows``: one record per table row - the table's ordinal, id and
  class, the row's section (``thead``/``tbody``/``tfoot``), its index within
  the section and class, and its cells as (tag, text nodes, hrefs).  Each
  table also gets one marker record with ``r_ord = -1`` so that a table with
  no rows still shows it exists.
* ``page_anchors``: one record per ``<a href>`` in page order, with its text
  and the tag and id of its parent element.

Character references are decoded.  Cells, rows and links left open are closed
by the next one, as browsers do.
"""

from __future__ import annotations

import re
import sys
from functools import partial
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks receive this module's functions by value: it needs only the standard
# library and pandas, so executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_SCHEMA = (
    "url string, fetched_at timestamp, t_ord int, t_id string, t_class string, section string, "
    "r_ord int, r_class string, cells array<struct<tag:string,texts:array<string>,hrefs:array<string>>>"
)
ANCHORS_SCHEMA = (
    "url string, fetched_at timestamp, a_ord int, href string, text string, parent_tag string, parent_id string"
)

# Records that a task turns into one frame; a batch of pages can have a million.
FRAME_RECORDS = 2000

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Most tags of a page of tables are these, written without attributes.
_PLAIN_START = re.compile("<(td|th|tr|thead|tbody|tfoot|div|li|span|p|b|i)>")
_PLAIN_END = re.compile("</(td|th|tr|thead|tbody|tfoot|table|a|div|li|span|p|b|i)>")


class _Tables(HTMLParser):
    """Collect table rows and anchors of one page.

    Plain tags are handled at once.  All other markup goes through the parser's
    search for attributes, quotes and the end of the tag, which takes several
    times as long and finds nothing in a plain tag.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple] = []
        self.anchors: list[tuple] = []
        self._stack: list[tuple[str, dict]] = []
        self._tables: list[dict] = []
        self._n_tables = 0
        self._anchor: dict | None = None

    # -- tags
    def parse_starttag(self, i: int) -> int:
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], [])
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        plain = _PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def updatepos(self, i: int, j: int) -> int:
        """Lines are not counted, as no record names one."""
        return j

    # -- tables
    def _table(self) -> dict | None:
        return self._tables[-1] if self._tables else None

    def _close_cell(self, t: dict) -> None:
        if t.get("cell") is not None and t.get("row") is not None:
            t["row"]["cells"].append(t["cell"])
        t["cell"] = None

    def _close_row(self, t: dict) -> None:
        self._close_cell(t)
        row = t.get("row")
        if row is not None:
            section = t.get("section") or "tbody"
            idx = t["counts"].get(section, 0)
            t["counts"][section] = idx + 1
            self.rows.append((t["ord"], t["id"], t["class"], section, idx, row["class"], row["cells"]))
        t["row"] = None

    def _close_anchor(self) -> None:
        if self._anchor is not None:
            self.anchors.append((self._anchor["href"], "".join(self._anchor["text"]),
                                 self._anchor["parent_tag"], self._anchor["parent_id"]))
        self._anchor = None

    def handle_starttag(self, tag: str, attrs) -> None:
        a = {k: (v if v is not None else "") for k, v in attrs}
        t = self._table()
        if tag == "table":
            t_new = {"ord": self._n_tables, "id": a.get("id"), "class": a.get("class"), "section": None,
                     "row": None, "cell": None, "counts": {}}
            self._n_tables += 1
            self.rows.append((t_new["ord"], t_new["id"], t_new["class"], None, -1, None, []))
            self._tables.append(t_new)
        elif t is not None and tag in ("thead", "tbody", "tfoot"):
            self._close_row(t)
            t["section"] = tag
        elif t is not None and tag == "tr":
            self._close_row(t)
            t["row"] = {"class": a.get("class"), "cells": []}
        elif t is not None and tag in ("td", "th"):
            self._close_cell(t)
            if t.get("row") is None:
                t["row"] = {"class": None, "cells": []}
            t["cell"] = {"tag": tag, "texts": [], "hrefs": []}
        if tag == "a":
            self._close_anchor()
        if tag == "a" and "href" in a:
            parent = self._stack[-1] if self._stack else ("", {})
            self._anchor = {"href": a["href"], "text": [], "parent_tag": parent[0],
                            "parent_id": parent[1].get("id")}
            if t is not None and t.get("cell") is not None:
                t["cell"]["hrefs"].append(a["href"])
        if tag not in _VOID:
            self._stack.append((tag, a))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        t = self._table()
        if tag == "a":
            self._close_anchor()
        if t is not None:
            if tag in ("td", "th"):
                self._close_cell(t)
            elif tag == "tr":
                self._close_row(t)
            elif tag in ("thead", "tbody", "tfoot"):
                self._close_row(t)
                t["section"] = None
            elif tag == "table":
                self._close_row(t)
                self._tables.pop()
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i][0] == tag:
                del self._stack[i:]
                break

    def handle_data(self, data: str) -> None:
        t = self._table()
        if t is not None and t.get("cell") is not None:
            t["cell"]["texts"].append(data)
        if self._anchor is not None:
            self._anchor["text"].append(data)

    def finish(self) -> None:
        self.close()
        self._close_anchor()
        while self._tables:
            self._close_row(self._tables[-1])
            self._tables.pop()


def _parse(html: str | None) -> _Tables:
    """Table rows and anchors of one page."""
    page = _Tables()
    page.feed(html or "")
    page.finish()
    return page


def _frames(records, columns):
    """``records`` as frames of at most ``FRAME_RECORDS`` rows, so that a task never holds those of many pages."""
    records = iter(records)
    while part := list(islice(records, FRAME_RECORDS)):
        yield pd.DataFrame(part, columns=columns)


def _page_records(pdf, every_page):
    for url, fetched_at, html in zip(pdf["url"], pdf["fetched_at"], pdf["html"]):
        if every_page:
            yield url, fetched_at, None, None, None, None, None, None, None
        for row in _parse(html).rows:
            yield url, fetched_at, *row


def _page_anchors(pdf):
    for url, fetched_at, html in zip(pdf["url"], pdf["fetched_at"], pdf["html"]):
        for i, anchor in enumerate(_parse(html).anchors):
            yield url, fetched_at, i, *anchor


def _rows_batches(batches, every_page=False):
    for pdf in batches:
        yield from _frames(_page_records(pdf, every_page), ["url", "fetched_at", "t_ord", "t_id", "t_class", "section", "r_ord", "r_class", "cells"])


def _anchor_batches(batches):
    for pdf in batches:
        yield from _frames(_page_anchors(pdf), ["url", "fetched_at", "a_ord", "href", "text", "parent_tag", "parent_id"])


def parse_partitions(spark: SparkSession) -> int:
    """Number of tasks that tokenise pages: the shuffle partition count, at least twice the cores."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        n = max(n, 2 * spark.sparkContext.defaultParallelism)
    except Exception:
        pass
    return n


def spread_pages(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, html) hash-partitioned over ``parse_partitions`` tasks.

    Tokenising costs far more per byte than a shuffle, and the pages usually
    arrive from an aggregate whose small output adaptive execution would merge
    into one task.  A repartition to an explicit count is kept as asked, so
    every parse runs on all cores; hashing (url, fetched_at) keeps a retried
    task's input the same.
    """
    cols = pages.select("url", "fetched_at", "html")
    return cols.repartition(parse_partitions(pages.sparkSession), F.xxhash64("url", "fetched_at"))


def page_rows(pages: DataFrame, every_page: bool = False) -> DataFrame:
    """Table-row records of (url, fetched_at, html) pages; see the module doc.

    With ``every_page`` each page gives one more record that names only the
    page, so that pages without a table show too.
    """
    return spread_pages(pages).mapInPandas(partial(_rows_batches, every_page=every_page), ROWS_SCHEMA)


def page_anchors(pages: DataFrame) -> DataFrame:
    """Anchor records of (url, fetched_at, html) pages, in page order."""
    return spread_pages(pages).mapInPandas(_anchor_batches, ANCHORS_SCHEMA)
