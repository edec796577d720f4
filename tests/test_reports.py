"""Queries without reference SQL, checked against brute-force Python models, exact
aggregates within their stated tolerance, or made-up inputs with known answers."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from docketeer.functions import render
from docketeer.operators import activity
from docketeer.plans import queries as q

from .compare import duckdb_rows, normalize, spark_rows


def _snapshots(root):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT snapshot_id, content FROM read_parquet('{os.path.join(root, 'export_snapshots.parquet')}')"
    ).fetchall()
    con.close()
    return rows


def _text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _parse(content):
    try:
        return json.loads(content)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_read_export_snapshots(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    want = []
    for sid, content in _snapshots(root):
        doc = _parse(content)
        if not isinstance(doc, dict):
            continue
        meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
        original = meta.get("original_metadata") if isinstance(meta.get("original_metadata"), dict) else {}
        generated = _text(meta.get("generated_at")) or _text(original.get("generated_at"))
        if isinstance(doc.get("issues"), dict):
            for key, e in doc["issues"].items():
                e = e if isinstance(e, dict) else {}
                want.append((sid, key, None, _text(e.get("repository_id")), _text(e.get("title")),
                             _text(e.get("state")), _text(meta.get("schema_version")), generated))
        if isinstance(doc.get("items"), list):
            for i, e in enumerate(doc["items"]):
                e = e if isinstance(e, dict) else {}
                ident = _text(e.get("id"))
                repo = _text(e.get("repository_id"))
                if repo is None and ident is not None and "#" in ident:
                    repo = ident.split("#", 1)[0]
                want.append((sid, ident, i, repo, _text(e.get("title")), _text(e.get("state")), None, generated))
    got = spark_rows(q.read_export_snapshots(spark, root))
    assert got == sorted((normalize(r) for r in want), key=repr)


ISSUE_TYPES = {"UserStoryIssue", "FeatureIssue", "FunctionalityIssue", "Issue"}
REQUIRED = ("type", "repository_id", "title", "issue_number", "state")


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_check_issue_snapshots(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    want = set()
    for sid, content in _snapshots(root):
        doc = _parse(content)
        if doc is None:
            want.add((sid, "unparseable"))
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("issues"), dict):
            continue
        issues = doc["issues"]
        meta = doc.get("metadata")
        if not isinstance(meta, dict) or any(meta.get(k) is None for k in ("generated_at", "schema_version", "generator")):
            want.add((sid, "metadata_missing"))
        if not isinstance(meta, dict) or meta.get("schema_version") != "1.0":
            want.add((sid, "schema_version"))
        if not issues:
            want.add((sid, "no_issues"))
        entries = [e if isinstance(e, dict) else {} for e in issues.values()]
        if any(e.get(k) is None for e in entries for k in REQUIRED):
            want.add((sid, "required_fields"))
        if any(e.get("type") not in ISSUE_TYPES for e in entries):
            want.add((sid, "type_value"))
        if any(e.get("state") not in ("open", "closed") for e in entries):
            want.add((sid, "state_value"))
        if any(not re.fullmatch(r"[^/]+/[^/#]+#[0-9]+", k) for k in issues):
            want.add((sid, "key_format"))
    got = {(r["snapshot_id"], r["rule"]) for r in q.check_issue_snapshots(spark, root).collect()}
    assert got == want


def test_snapshot_drift(spark, sf001):
    sid = min(r[0] for r in _snapshots(sf001))
    old = {r["issue_id"]: (r["title"], r["state"]) for r in q.read_export_snapshots(spark, sf001).collect()
           if r["snapshot_id"] == sid}
    repos = {i.split("#", 1)[0] for i in old if i and "#" in i}
    latest = duckdb_rows(f"SELECT org, repo, number, title, state FROM {render.latest_rows_sql()}", sf001)
    new = {f"{o}/{r}#{n}": (t, s) for o, r, n, t, s in latest if f"{o}/{r}" in repos}
    want = set()
    for key in set(old) | set(new):
        if key not in new:
            want.add((key, "removed"))
        elif key not in old:
            want.add((key, "added"))
        elif old[key] != new[key]:
            want.add((key, "changed"))
    got = {(r["issue_id"], r["change"]) for r in q.snapshot_drift(spark, sf001, snapshot_id=sid).collect()}
    assert got == want


def test_approx_distinct_commenters_within_tolerance(spark, sf001):
    exact = {
        (o, r): (n, c)
        for o, r, n, c in duckdb_rows(
            'SELECT org, repo, count(DISTINCT "user".login), count(DISTINCT comment_id) FROM issue_comments GROUP BY ALL',
            sf001,
        )
    }
    rows = q.approx_distinct_commenters(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, c = exact[(r["org"], r["repo"])]
        assert abs(r["commenters"] - n) <= max(0.05 * n, 2)
        assert r["comments"] == c


def test_approx_cycle_time_quantiles_within_rank_tolerance(spark, sf001):
    hours = defaultdict(list)
    for o, r, h in duckdb_rows(
        f"SELECT org, repo, (epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0 FROM "
        f"{render.latest_rows_sql(where=f'list_contains({render.DOC_LABELS_SQL}, query_label)')} "
        "WHERE state = 'closed' AND closed_at IS NOT NULL",
        sf001,
    ):
        hours[(o, r)].append(h)
    rows = q.approx_cycle_time_quantiles(spark, sf001).collect()
    assert len(rows) == len(hours)
    for row in rows:
        values = sorted(hours[(row["org"], row["repo"])])
        n = len(values)
        assert row["closed_issues"] == n
        for p, v in ((0.5, row["p50_hours"]), (0.9, row["p90_hours"])):
            below = sum(1 for x in values if x < v - 1e-6)
            upto = sum(1 for x in values if x <= v + 1e-6)
            assert upto >= 1 and below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n, (row, values)


def test_sample_is_exact_size_distinct_and_repeatable(spark, sf001):
    doc = duckdb_rows(
        f"SELECT org, repo, number FROM {render.latest_rows_sql(where=f'list_contains({render.DOC_LABELS_SQL}, query_label)')}",
        sf001,
    )
    per_repo = defaultdict(set)
    for o, r, n in doc:
        per_repo[(o, r)].add(n)
    first = q.sample_issues_for_review(spark, sf001, k=3, seed=11).collect()
    again = q.sample_issues_for_review(spark, sf001, k=3, seed=11).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    picked = defaultdict(list)
    for r in first:
        picked[(r["org"], r["repo"])].append(r["number"])
    assert set(picked) == set(per_repo)
    for key, numbers in picked.items():
        assert len(numbers) == len(set(numbers)) == min(3, len(per_repo[key]))
        assert set(numbers) <= per_repo[key]
    other = q.sample_issues_for_review(spark, sf001, k=3, seed=12).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, first))


def test_duplicate_titles_against_python_normalization(spark, odd):
    latest = duckdb_rows(
        f"SELECT org, repo, number, title FROM {render.latest_rows_sql(where=f'list_contains({render.DOC_LABELS_SQL}, query_label)')}",
        odd,
    )
    groups = defaultdict(list)
    for o, r, n, t in latest:
        if t is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", t).lower().split())
        if key:
            groups[(o, r, key)].append(n)
    want = sorted(
        (normalize((o, r, k, tuple(sorted(ns)), len(ns))) for (o, r, k), ns in groups.items() if len(ns) >= 2), key=repr
    )
    assert spark_rows(q.duplicate_titles(spark, odd)) == want


def test_audit_record_is_sparse_enrich_audit(spark, sf001):
    enriched = {(r["org"], r["repo"], r["number"]): r for r in q.enrich_audit(spark, sf001).collect()}
    records = q.audit_record(spark, sf001).collect()
    assert len(records) == len(enriched)
    for rec in records:
        e = enriched[(rec["org"], rec["repo"], rec["number"])]
        got = json.loads(rec["record"])
        want = {}
        for key in ("created_by", "closed_by"):
            if e[key]:
                want[key] = e[key]
        if e["comments_count"] and e["comments_count"] > 0:
            want["comments_count"] = e["comments_count"]
        for key in ("last_commented_at", "last_commented_by"):
            if e[key] is not None:
                want[key] = e[key]
        if e["audit_events"]:
            want["audit_events"] = [
                {k: v for k, v in ev.asDict().items() if v is not None or k == "timestamp"} for ev in e["audit_events"]
            ]
        assert got == want


def test_top_k_per_group_on_a_hot_group(spark):
    # made-up counts: one group holds most rows, with ties broken by login
    rows = [("hot", f"u{i:04d}", i % 17) for i in range(3000)] + [("cold", f"v{i}", i) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, login string, n bigint")
    got = activity.top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("login")], 5, F.col("login"), buckets=8)
    got = sorted((r["g"], r["rank_pos"], r["login"]) for r in got.collect())
    want = []
    for g in ("cold", "hot"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, m[1]) for i, m in enumerate(members)]
    assert got == sorted(want)


def test_inversions_within_and_across_hours(spark):
    # made-up events: many in one hour, others hours apart, some at equal times, one without a time
    minutes = [(p * 37) % 50 if p % 3 else (p * 101) % 900 for p in range(60)]
    rows = [("o", "r", 1, p, p, m) for p, m in enumerate(minutes)] + [("o", "r", 1, 60, 60, None), ("o", "r", 2, 61, 0, 5)]
    events = spark.createDataFrame(rows, "org string, repo string, number long, event_id long, event_pos int, m int").selectExpr(
        "*", "timestamp'2024-01-01 00:30:00' + make_interval(0, 0, 0, 0, 0, m) as created_at"
    )
    want = sum(a > b for i, a in enumerate(minutes) for b in minutes[i + 1 :])
    assert [tuple(r) for r in activity.timeline_order_anomalies(events).collect()] == [("o", "r", 1, 60, want)]


def test_ones_before_with_small_blocks(spark):
    # made-up positions: each row counts earlier rows of its group with bit 1
    rows = [("g", p % 7, p, (p * 5) % 3 == 0) for p in range(60)] + [("h", 0, 3, True), ("h", 0, 3, False)]
    df = spark.createDataFrame(rows, "g string, level int, event_pos int, b boolean").selectExpr(
        "g", "level", "event_pos", "cast(b as bigint) as bit"
    )
    got = sorted(tuple(r) for r in activity.ones_before(df, ["g", "level"], block=4).collect())
    want = []
    for g, level, pos, b in rows:
        before = sum(1 for g2, l2, p2, b2 in rows if (g2, l2) == (g, level) and p2 < pos and b2)
        want.append((g, level, pos, int(b), before))
    assert got == sorted(want)


def _items_doc(items, **meta_overrides):
    meta = {
        "producer": {"name": "docketeer", "version": "0.1.0", "build": None},
        "run": {k: None for k in ("run_id", "run_attempt", "actor", "workflow", "ref", "sha")},
        "source": {"systems": ["GitHub"], "repositories": ["o/r"], "organization": "o", "enterprise": None},
        "original_metadata": {"generated_at": "2026-01-01T00:00:00+00:00", "schema_version": "1.0.0",
                              "inputs": {"project_state_mining_enabled": True}},
    }
    meta.update(meta_overrides)
    return json.dumps({"items": items, "metadata": meta, "warnings": []})


GOOD_ITEM = {
    "id": "o/r#1", "title": "A story", "state": "open", "tags": ["DocumentedUserStory"],
    "url": "https://example.test/o/r/issues/1",
    "timestamps": {"created": "2026-01-01T00:00:00+00:00", "updated": "2026-01-02T00:00:00+00:00"},
    "description": "", "business_value": [], "preconditions": [],
    "acceptance_criteria": [{"id": "AC-1", "state": "Active", "version": "1", "description": "works"}],
}


def test_validate_items_contract_on_made_up_documents(spark, scratch_dir):
    # made-up export documents: one valid, one with known violations, one truncated
    bad_item = dict(GOOD_ITEM, title=None, tags="docs")
    bad_item["acceptance_criteria"] = [{"state": "Active", "version": "1", "description": "no id"}]
    del bad_item["url"]
    rows = [
        (1, "good.json", _items_doc([GOOD_ITEM])),
        (2, "bad.json", _items_doc([GOOD_ITEM, bad_item], producer={"name": "x"})),
        (3, "cut.json", _items_doc([GOOD_ITEM])[:40]),
    ]
    df = spark.createDataFrame(rows, "snapshot_id bigint, path string, content string").withColumn(
        "written_at", F.current_timestamp()
    )
    folder = os.path.join(scratch_dir, "landing")
    df.write.parquet(os.path.join(folder, "export_snapshots.parquet"))
    got = {(r["snapshot_id"], r["path"]) for r in q.validate_items_contract(spark, folder).collect()}
    assert not any(sid == 1 for sid, _ in got)
    assert {
        (2, "items[1].title"), (2, "items[1].tags"), (2, "items[1].url"),
        (2, "items[1].acceptance_criteria[0].id"), (2, "metadata.producer.version"),
    } <= got
    assert not any(sid == 2 and path.startswith("items[0]") for sid, path in got)
    assert (3, "") in got


def _listing(listing_id, updated, fetched, body):
    return (listing_id, "o", "r", "DocumentedFeature", 1, fetched, 7, "t", "open", "u", body, [("DocumentedFeature",)],
            updated, updated, None, ("a",), None, 0)


def test_criteria_history_on_made_up_versions(spark):
    import datetime as dt

    # made-up versions of one issue body: AC-2 changes state, AC-3 is added, AC-1 removed
    table = "| ID | State | Version | Description |\n|---|---|---|---|\n"
    v1 = "## Acceptance Criteria\n" + table + "| AC-1 | Active | 1 | one |\n| AC-2 | Active | 1 | two |\n"
    v2 = "## Acceptance Criteria\n" + table + "| AC-2 | Deprecated | 1 | two |\n| AC-3 | Active | 2 | three |\n"
    t = dt.datetime(2025, 1, 1)
    rows = [
        _listing(1, t, t, v1),
        _listing(2, t + dt.timedelta(days=1), t + dt.timedelta(days=2), v2),
        _listing(2, t + dt.timedelta(days=1), t + dt.timedelta(days=2), v2),
    ]
    schema = (
        "listing_id bigint, org string, repo string, query_label string, page_no int, fetched_at timestamp, "
        "number bigint, title string, state string, html_url string, body string, labels array<struct<name:string>>, "
        "created_at timestamp, updated_at timestamp, closed_at timestamp, user struct<login:string>, "
        "closed_by struct<login:string>, comments int"
    )
    df = spark.createDataFrame(rows, schema)
    from docketeer.operators import bodies

    got = sorted((r["criterion_id"], r["change"], r["old_state"], r["new_state"]) for r in bodies.criteria_history(df).collect())
    assert got == [
        ("AC-1", "removed", "Active", None),
        ("AC-2", "state_changed", "Active", "Deprecated"),
        ("AC-3", "added", None, "Active"),
    ]


def _item_page(page_id, fetch_id, items):
    nodes = [
        {"content": {"number": n, "repository": {"name": "r", "owner": {"login": "o"}}},
         "fieldValues": {"nodes": [{"__typename": "ProjectV2ItemFieldSingleSelectValue", "name": s}]}}
        for n, s in items
    ]
    payload = {"data": {"node": {"items": {"pageInfo": {"endCursor": "c", "hasNextPage": False}, "nodes": nodes}}}}
    return (page_id, fetch_id, "B1", 1, 200, json.dumps(payload))


def test_board_status_changes_on_made_up_reads(spark):
    import datetime as dt

    from docketeer.operators import projects
    from docketeer.sources import board_items, catalog

    # made-up board B1 read twice: issue 1 moves, issue 2 leaves, issue 3 arrives
    pages = spark.createDataFrame(
        [_item_page(1, 10, [(1, "Todo"), (2, "Todo")]), _item_page(2, 11, [(1, "Done"), (3, "Todo")])],
        "page_id bigint, fetch_id bigint, project_id string, page_no int, http_status int, payload string",
    ).withColumn("fetched_at", F.lit(dt.datetime(2026, 1, 1)))
    fields = {"data": {"repository": {"projectV2": {"fields": {"nodes": [
        {"name": "Status", "options": [{"name": "Todo"}, {"name": "Done"}]}]}}}}}
    catalog_pages = spark.createDataFrame(
        [(1, "fields", "o", "r", "B1", 200, json.dumps(fields))],
        "page_id bigint, kind string, org string, repo string, project_id string, http_status int, payload string",
    )
    resolved = projects.resolve_board_status(
        board_items.scan_board_items(pages), catalog.board_field_options(catalog_pages)
    )
    got = sorted((r["number"], r["change"], r["old_status"], r["new_status"])
                 for r in projects.board_status_changes(resolved, board_items.whole_reads(pages)).collect())
    assert got == [(1, "moved", "Todo", "Done"), (2, "removed", "Todo", None), (3, "added", None, "Todo")]
