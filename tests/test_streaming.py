"""Streaming and incremental jobs: the final tables equal the whole-feed rule whatever the
arrival order and batch split, and a restart neither loses nor doubles rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docketeer.plans import refresh
from docketeer.streaming import jobs
from docketeer.tables import read_table

from .compare import assert_same

STREAMS = {
    "issue_listings": (jobs.stream_issue_latest, jobs.LATEST_VERSIONS_SQL),
    "issue_events": (jobs.stream_audit_trails, jobs.STREAMED_TRAILS_SQL),
    "issue_comments": (jobs.stream_comment_counts, jobs.HOURLY_COMMENTS_SQL),
}


def split_feed(source_root: str, table: str, target_root: str, parts: int, seed: int = 3) -> list[str]:
    """Copy ``table`` into ``parts`` files of shuffled rows; returns the file paths.
    Retried-page copies end up in different files, so they arrive in different batches."""
    rows = pq.read_table(os.path.join(source_root, f"{table}.parquet"))
    order = pa.array(sorted(range(rows.num_rows), key=lambda i: (i * 7919 + seed) % 10007))
    shuffled = rows.take(order)
    step = -(-rows.num_rows // parts)
    out = os.path.join(target_root, "chunks")
    os.makedirs(out, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(shuffled.slice(i * step, step), path)
        paths.append(path)
    return paths


def feed(paths: list[str], root: str, table: str) -> None:
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy(p, folder)


@pytest.mark.parametrize("table", sorted(STREAMS))
def test_stream_over_whole_table(spark, sf001, scratch_dir, table):
    fn, sql = STREAMS[table]
    assert_same(fn(spark, sf001, state_dir=os.path.join(scratch_dir, "state")), sql, sf001)


@pytest.mark.parametrize("table", sorted(STREAMS))
def test_stream_late_rows_and_restart(spark, odd, scratch_dir, table):
    fn, sql = STREAMS[table]
    paths = split_feed(odd, table, scratch_dir, parts=6)
    root = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    feed(paths[:3], root, table)
    first = fn(spark, root, state_dir=state).count()
    assert first > 0
    feed(paths[3:], root, table)
    result = fn(spark, root, state_dir=state)
    assert_same(result, sql, os.path.join(scratch_dir, "landing"))
    # running again with nothing new changes nothing
    assert_same(fn(spark, root, state_dir=state), sql, root)


def test_refresh_day_by_day_equals_whole_table(spark, odd, scratch_dir):
    table_dir = os.path.join(scratch_dir, "issues")
    listings = read_table(spark, odd, "issue_listings")
    first_day = listings.agg({"fetched_at": "min"}).first()[0].date()
    refresh.apply_batches(listings.where(f"to_date(fetched_at) = date'{first_day}'"), table_dir)
    applied = refresh.apply_batches(listings, table_dir)
    assert len(applied) == 1  # the new day only
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, odd)


def test_refresh_finds_rows_that_land_late_for_an_older_day(spark, odd, scratch_dir):
    table_dir = os.path.join(scratch_dir, "issues")
    listings = read_table(spark, odd, "issue_listings")
    first_day = listings.agg({"fetched_at": "min"}).first()[0].date()
    refresh.apply_batches(listings.where(f"to_date(fetched_at) != date'{first_day}' or listing_id % 2 = 0"), table_dir)
    refresh.apply_batches(listings, table_dir)
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, odd)


def test_refresh_any_row_split_equals_whole_table(spark, odd, scratch_dir):
    table_dir = os.path.join(scratch_dir, "issues")
    listings = read_table(spark, odd, "issue_listings")
    refresh.apply_batches(listings.where("listing_id % 3 = 0"), table_dir)
    refresh.apply_batches(listings.where("listing_id % 3 <> 0"), table_dir, skip_recorded=False)
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, odd)


def test_refresh_reapplied_batch_changes_nothing(spark, sf001, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    first = refresh.refresh_issue_table(spark, sf001, state_dir=state)
    assert_same(first, refresh.REFRESHED_TABLE_SQL, sf001)
    table_dir = os.path.join(state, "table")
    applied = refresh.apply_batches(read_table(spark, sf001, "issue_listings"), table_dir)
    assert applied == []
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, sf001)


def test_compaction_keeps_the_table_and_later_batches(spark, odd, scratch_dir):
    table_dir = os.path.join(scratch_dir, "issues")
    listings = read_table(spark, odd, "issue_listings")
    refresh.apply_batches(listings.where("listing_id % 3 = 0"), table_dir)
    first = refresh.compact_table(spark, table_dir)
    assert first is not None
    refresh.apply_batches(listings.where("listing_id % 3 = 1"), table_dir, skip_recorded=False)
    refresh.compact_table(spark, table_dir)
    refresh.apply_batches(listings.where("listing_id % 3 = 2"), table_dir, skip_recorded=False)
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, odd)


def test_stream_table_compaction(spark, sf001, scratch_dir):
    from docketeer.streaming import keyed_log

    state = os.path.join(scratch_dir, "state")
    jobs.stream_comment_counts(spark, sf001, state_dir=state)
    table_dir = os.path.join(state, "table")
    keyed_log.compact(spark, table_dir, jobs.HOURLY_SCHEMA, ["org", "repo", "hour"])
    assert keyed_log.live_attempts(spark, table_dir) == 0
    assert_same(jobs.stream_comment_counts(spark, sf001, state_dir=state), jobs.HOURLY_COMMENTS_SQL, sf001)


def test_refresh_folds_as_days_are_recorded(spark, odd, scratch_dir):
    table_dir = os.path.join(scratch_dir, "issues")
    listings = read_table(spark, odd, "issue_listings")
    first_day = listings.agg({"fetched_at": "min"}).first()[0].date()
    refresh.apply_batches(listings.where(f"to_date(fetched_at) = date'{first_day}'"), table_dir, compact_every=1)
    refresh.apply_batches(listings, table_dir, compact_every=1)
    assert os.path.isdir(os.path.join(table_dir, "compacted"))
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, odd)


def test_stream_folds_every_few_batches(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    paths = split_feed(odd, "issue_events", scratch_dir, parts=5)
    root = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    feed(paths, root, "issue_events")
    result = jobs.stream_audit_trails(spark, root, state_dir=state)
    assert os.path.isdir(os.path.join(state, "table", "compacted"))
    assert_same(result, jobs.STREAMED_TRAILS_SQL, root)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=4), salt=st.integers(min_value=0, max_value=1000))
def test_refresh_any_split_property(spark, odd, parts, salt):
    import tempfile

    table_dir = tempfile.mkdtemp(prefix="docketeer-prop-")
    listings = read_table(spark, odd, "issue_listings")
    for part in range(parts):
        chunk = listings.where(f"pmod(xxhash64(listing_id, {salt}), {parts}) = {part}")
        refresh.apply_batches(chunk, table_dir, skip_recorded=False, compact_every=2)
    assert_same(refresh.current_table(spark, table_dir), refresh.REFRESHED_TABLE_SQL, odd)


def test_board_reads_stream_whole_and_split(spark, sf001, odd, scratch_dir):
    from docketeer.streaming import board_reads

    whole = board_reads.stream_board_items(spark, sf001, state_dir=os.path.join(scratch_dir, "whole"))
    assert_same(whole, board_reads.COMPLETE_READ_ITEMS_SQL, sf001)
    paths = split_feed(odd, "item_pages", scratch_dir, parts=5)
    root = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "split")
    feed(paths[:2], root, "item_pages")
    board_reads.stream_board_items(spark, root, state_dir=state).count()
    feed(paths[2:], root, "item_pages")
    assert_same(board_reads.stream_board_items(spark, root, state_dir=state), board_reads.COMPLETE_READ_ITEMS_SQL, root)


def test_streamed_item_statuses(spark, odd, scratch_dir):
    from docketeer.streaming import board_reads

    got = board_reads.stream_board_item_statuses(spark, odd, state_dir=os.path.join(scratch_dir, "state"))
    assert_same(got, board_reads.COMPLETE_READ_STATUSES_SQL, odd)


def board_page(page_id, fetch_id, page_no, numbers, more=False, status=200, project="B"):
    """A made-up page of board items."""
    nodes = [{"content": {"number": n, "repository": {"name": "r", "owner": {"login": "o"}}},
              "fieldValues": {"nodes": [{"__typename": "ProjectV2ItemFieldSingleSelectValue", "name": "Done"}]}} for n in numbers]
    payload = json.dumps({"data": {"node": {"items": {"pageInfo": {"endCursor": "c", "hasNextPage": more}, "nodes": nodes}}}})
    return {"page_id": page_id, "fetch_id": fetch_id, "project_id": project, "page_no": page_no, "http_status": status,
            "fetched_at": dt.datetime(2025, 1, 1), "payload": payload if status == 200 else None}


def test_current_board_statuses_follow_the_pages(spark, scratch_dir):
    from docketeer.streaming import board_reads

    root, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    options = {"data": {"repository": {"projectV2": {"fields": {"nodes": [{"name": "Status", "options": [{"name": "Done"}]}]}}}}}
    catalog = {"page_id": 1, "kind": "fields", "org": "o", "repo": "r", "project_id": "B", "http_status": 200,
               "fetched_at": dt.datetime(2025, 1, 1), "payload": json.dumps(options)}
    os.makedirs(f"{root}/item_pages.parquet")
    pq.write_table(pa.Table.from_pylist([catalog]), f"{root}/catalog_pages.parquet")
    arrivals = [
        ([board_page(1, 1, 2, [2, 2])], {2: 2}),  # pages count from the first one that landed
        ([board_page(2, 1, 1, [1], more=True)], {1: 1, 2: 2}),
        ([board_page(3, 2, 1, [3], more=True)], {1: 1, 2: 2}),  # a newer read, not yet complete
        ([board_page(4, 2, 3, [4])], {1: 1, 2: 2}),  # its second page is missing
        ([board_page(5, 2, 2, [5], more=True)], {3: 1, 4: 1, 5: 1}),
        ([board_page(6, 3, 1, [])], {}),  # the board was emptied
        ([board_page(7, 3, 2, [], status=502)], {3: 1, 4: 1, 5: 1}),  # late failures take reads back
        ([board_page(8, 2, 4, [], status=502)], {1: 1, 2: 2}),
    ]
    for number, (rows, expected) in enumerate(arrivals):
        pq.write_table(pa.Table.from_pylist(rows, schema=PAGE_SCHEMA), f"{root}/item_pages.parquet/{number}.parquet")
        found = board_reads.stream_board_statuses(spark, root, state_dir=state).collect()
        assert {r.number: len(r.project_statuses) for r in found} == expected, number
        assert all(s.status == "Done" and s.project_id == "B" for r in found for s in r.project_statuses)
    assert_same(board_reads.stream_board_statuses(spark, root, state_dir=f"{state}-new"), board_reads.CURRENT_STATUSES_SQL, root)


PAGE_SCHEMA = pa.schema([("page_id", pa.int64()), ("fetch_id", pa.int64()), ("project_id", pa.string()), ("page_no", pa.int32()),
                         ("http_status", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("payload", pa.string())])


def test_current_board_statuses_in_any_order(spark, sf001, odd, scratch_dir):
    from docketeer.streaming import board_reads

    whole = board_reads.stream_board_statuses(spark, sf001, state_dir=os.path.join(scratch_dir, "whole"))
    assert_same(whole, board_reads.CURRENT_STATUSES_SQL, sf001)
    paths = split_feed(odd, "item_pages", scratch_dir, parts=5)
    root, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "split")
    feed(paths[:2], root, "item_pages")
    shutil.copy(os.path.join(odd, "catalog_pages.parquet"), root)
    board_reads.stream_board_statuses(spark, root, state_dir=state).count()
    feed(paths[2:], root, "item_pages")
    assert_same(board_reads.stream_board_statuses(spark, root, state_dir=state), board_reads.CURRENT_STATUSES_SQL, root)
