"""Issues replayed over time, release notes, and the plan of what to read again."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from docketeer.operators import history, releases, repairs

EVENTS = "org string, repo string, number long, event_id long, event_pos int, event string, created_at timestamp, label string, assignee string, milestone string"
LISTINGS = (
    "listing_id long, org string, repo string, query_label string, fetched_at timestamp, number long, state string, title string, html_url string, "
    "labels array<struct<name:string>>, created_at timestamp, closed_at timestamp, user struct<login:string>, closed_by struct<login:string>"
)
STORY = "DocumentedUserStory"
day = lambda n: dt.datetime(2025, 1, n)


def listing(number, title="t", state="closed", label=STORY, closer=None):
    """A made-up listing row."""
    return (number, "o", "r", label, day(20), number, state, title, f"https://host/o/r/issues/{number}", [(label,)], day(5), day(number), ("ann",), (closer,))


def event(number, pos, name, at, label=None, assignee=None, milestone=None):
    """A made-up timeline event."""
    return ("o", "r", number, 100 * number + pos, pos, name, at and day(at), label, assignee, milestone)


def test_periods(spark):
    events = [
        event(1, 1, "labeled", 3, label="early"),  # before the issue was opened
        event(1, 2, "labeled", 7, label="b"), event(1, 3, "assigned", 7, assignee="Ann"), event(1, 4, "labeled", 7, label="a"),
        event(1, 5, "labeled", 8, label="a"),  # changes nothing
        event(1, 6, "labeled", 9, label="x"), event(1, 7, "unlabeled", 9, label="x"),  # gone within the moment
        event(1, 8, "unlabeled", 9), event(1, 9, "milestoned", 9), event(1, 10, "closed", None), event(1, 11, "mentioned", 9),
        event(1, 13, "milestoned", 10, milestone="M"), event(1, 12, "closed", 11), event(1, 14, "demilestoned", 12), event(1, 15, "reopened", 12),
        event(2, 1, "closed", 6),  # not a documentation issue
    ]
    listings = spark.createDataFrame([listing(1), listing(2, label="bug"), listing(3)], LISTINGS)
    rows = history.replay_issue_history(listings, spark.createDataFrame(events, EVENTS)).orderBy("number", "valid_from").collect()
    assert [(r.number, r.valid_from.day, r.valid_to and r.valid_to.day, r.state, r.labels, r.assignees, r.milestone) for r in rows] == [
        (1, 5, 7, "open", ["early"], [], None),
        (1, 7, 10, "open", ["a", "b", "early"], ["Ann"], None),
        (1, 10, 11, "open", ["a", "b", "early"], ["Ann"], "M"),
        (1, 11, 12, "closed", ["a", "b", "early"], ["Ann"], "M"),
        (1, 12, None, "open", ["a", "b", "early"], ["Ann"], None),
        (3, 5, None, "open", [], [], None),
    ]


def test_titles_do_not_break_the_notes(spark):
    titles = ["plain", None, " \t", "](x)", "a\n## b\r\n- c", "`code", "\\", "[x](y) ![z](w)", "<b> &amp; *s* _e_", "$1 日本語"]
    rows = [listing(n, title, closer="bob" if n == 1 else "") for n, title in enumerate(titles, 1)]
    rows += [listing(20, state="open"), listing(21, label="DocumentedFeature")]
    events = [event(n, 1, "milestoned", 6, milestone="v1\n# [2]") for n in (*range(1, 11), 20, 21)]
    comments = spark.createDataFrame([("o", "r", 1, ("Cid",)), ("o", "r", 20, ("dee",)), ("o", "r", 2, None)], "org string, repo string, number long, user struct<login:string>")
    found = releases.release_notes(spark.createDataFrame(rows, LISTINGS), spark.createDataFrame(events, EVENTS), comments).collect()
    assert len(found) == 1
    row = found[0]
    assert (row.stories, row.features, row.functionalities, row.others) == (list(range(1, 11)), [21], [], [])
    assert row.contributors == ["Cid", "ann", "bob"] and row.last_closed_at == day(21)
    lines = row.notes.split("\n")
    assert [x for x in lines if x.startswith("#")] == ["# v1 \\# \\[2\\]", "## User stories", "## Features"]
    links = [re.fullmatch(r"- \[((?:[^\\\[\]`]|\\.)*)\]\((\S+)\)", x) for x in lines if x.startswith("-")]
    assert [m[2].rsplit("/", 1)[1] for m in links] == [str(n) for n in (*range(1, 11), 21)]
    shown = [re.sub(r"\\(.)", r"\1", m[1]) for m in links]
    assert shown == ["plain", "o/r#2", "o/r#3", "](x)", "a ## b - c", *titles[5:], "t"]


def test_reads_to_repeat(spark):
    page = lambda more: '{"data": {"node": {"items": {"pageInfo": {"hasNextPage": %s}, "nodes": []}}}}' % str(more).lower()
    boards = '{"data": {"repository": {"projectsV2": {"nodes": [{"id": "whole"}, {"id": "never"}, {"id": "never"}]}}}}'
    errors = [("comments", "o", "r", 1, 3, 404), ("comments", "o", "r", 1, 2, 500), ("events", "o", "r", 1, 4, 500), ("events", "o", "r", 1, 3, 500), ("issues", "o", "r", None, 9, 502)]
    lookups = [
        (1, "projects", "o", "r", None, 200, boards), (2, "projects", "o", "r", None, 500, None),
        (3, "fields", "o", "r", "whole", 404, None), (4, "fields", "o", "r", "whole", 200, '{"errors": []}'),
    ]
    pages = [
        ("whole", 1, 1, 500, None), ("whole", 2, 1, 200, page(True)), ("whole", 2, 2, 200, page(False)),  # only the newest read counts
        ("gap", 3, 1, 200, page(True)), ("gap", 3, 3, 200, page(False)), ("cut", 4, 1, 200, page(True)),
        ("failed", 5, 1, 200, page(False)), ("failed", 6, 1, 404, None), ("failed", 6, 2, 200, "{"),
    ]
    found = repairs.plan_harvest_repairs(
        spark.createDataFrame(errors, "kind string, org string, repo string, number long, page_no int, http_status int"),
        spark.createDataFrame(lookups, "page_id long, kind string, org string, repo string, project_id string, http_status int, payload string"),
        spark.createDataFrame(pages, "project_id string, fetch_id long, page_no int, http_status int, payload string").withColumn("page_id", F.monotonically_increasing_id()),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("comments", "o", "r", 1, None, None, 2, True),
        ("events", "o", "r", 1, None, 3, 2, False),
        ("issues", "o", "r", None, None, None, 1, False),
        ("fields", "o", "r", None, "whole", None, 2, True),
        ("items", None, None, None, "gap", None, 0, False),
        ("items", None, None, None, "cut", None, 0, False),
        ("items", None, None, None, "failed", None, 2, True),
        ("items", None, None, None, "never", None, 0, False),
    }
