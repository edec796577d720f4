"""A harvest that was stopped goes on after the last landed page."""

from __future__ import annotations

import os

import pytest

from docketeer.streaming.page_harvest import harvest_pages

PAGES = {"board": 7, "o/r": 5, "flaky": 3, "loop": 4}
TARGETS = [("items", "board", 1), ("issues", "o/r", 2), ("items", "flaky", 3), ("items", "loop", 4), ("items", "board", 1)]


class PagedApi:
    """Made-up API for the test.  Every request leaves a file, so that requests can be counted across
    worker processes; while ``broken`` exists, the third page of ``o/r`` ends the task."""

    def __init__(self, folder: str):
        self.folder = folder

    def fetch(self, target, cursor):
        name, page = target["target"], int(cursor or 0) + 1
        asked = len([f for f in os.listdir(self.folder) if f.startswith(f"{name.replace('/', '-')}.{page}.")])
        open(f"{self.folder}/{name.replace('/', '-')}.{page}.{asked}", "x").close()
        if name == "o/r" and page == 3 and os.path.exists(f"{self.folder}/broken"):
            raise ConnectionError("made up for the test")
        if name == "flaky" and page == 2 and not asked:
            return 502, None, None
        if name == "loop" and page == PAGES["loop"]:
            return 200, "{}", "2"
        return 200, f'{{"page": {page}}}', str(page) if page < PAGES[name] else None


def test_stopped_harvest_goes_on_where_it_was(spark, scratch_dir):
    requests, folder = f"{scratch_dir}/requests", f"{scratch_dir}/pages"
    os.mkdir(requests)
    open(f"{requests}/broken", "x").close()
    targets = spark.createDataFrame(TARGETS, "kind string, target string, read_id int")
    with pytest.raises(Exception, match="made up for the test"):
        harvest_pages(targets, PagedApi(requests), folder, pages=2)
    os.rename(f"{requests}/broken", f"{requests}/mended")
    before = set(os.listdir(requests))

    landed = harvest_pages(targets, PagedApi(requests), folder, pages=2).collect()
    assert sorted((r.target, r.page_no) for r in landed) == sorted((name, page) for name, n in PAGES.items() for page in range(1, n + 1))
    assert all(r.http_status == 200 and r.cursor == (str(r.page_no - 1) if r.page_no > 1 else None) for r in landed)
    asked = set(os.listdir(requests)) - before
    assert not [f for f in asked if f.startswith(("board.1.", "board.2.", "o-r.1.", "o-r.2.", "flaky.1.", "loop.1."))]

    assert len(harvest_pages(targets, PagedApi(requests), folder).collect()) == len(landed)
    assert set(os.listdir(requests)) - before == asked  # nothing was left to fetch


def test_no_targets(spark, scratch_dir):
    targets = spark.createDataFrame([], "kind string, target string, read_id long")
    assert harvest_pages(targets, PagedApi(scratch_dir), f"{scratch_dir}/pages").count() == 0
