"""The paged API source stops at a failed page or a looping cursor."""

from __future__ import annotations

import json

from docketeer.sources import api_pages

COLUMNS = ["kind", "target", "read_id", "page_no", "http_status", "payload"]


def _page(cursor, has_next):
    return json.dumps({"data": {"node": {"items": {"pageInfo": {"endCursor": cursor, "hasNextPage": has_next}, "nodes": []}}}})


class ScriptedTransport:
    """Made-up API for the test: three pages for board A, a failure on board B's second
    page, and a cursor that loops on board C."""

    def fetch(self, target, cursor):
        name = target["target"]
        if name == "A":
            chain = {None: ("c1", True), "c1": ("c2", True), "c2": ("c3", False)}
            end, more = chain[cursor]
            return 200, _page(end, more), end if more else None
        if name == "B":
            return (200, _page("b1", True), "b1") if cursor is None else (502, None, None)
        return 200, _page("loop", True), "loop"


def test_cursor_following_stops_where_it_must(spark):
    targets = [{"kind": "items", "target": t, "read_id": i} for i, t in enumerate("ABC")]
    rows = api_pages.read_api_pages(spark, targets, ScriptedTransport()).collect()
    pages = {}
    for r in rows:
        pages.setdefault(r["target"], []).append((r["page_no"], r["cursor"], r["http_status"]))
    assert sorted(pages["A"]) == [(1, None, 200), (2, "c1", 200), (3, "c2", 200)]
    assert sorted(pages["B"]) == [(1, None, 200), (2, "b1", 502)]
    assert sorted(pages["C"]) == [(1, None, 200), (2, "loop", 200)]


def test_distributed_and_listed_targets_agree(spark):
    targets = [{"kind": "items", "target": t, "read_id": i} for i, t in enumerate("ABC")]
    listed = api_pages.read_api_pages(spark, targets, ScriptedTransport()).select(*COLUMNS)
    frame = spark.createDataFrame(targets, "kind string, target string, read_id bigint")
    spread = api_pages.follow_cursors(frame, ScriptedTransport(), partitions=2).select(*COLUMNS)
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, spread.collect()))
