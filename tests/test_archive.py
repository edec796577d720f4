"""Merging earlier export documents: hand-written documents, any order, and one above a variant's size."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketeer.operators import archive

DAY = dt.datetime(2025, 1, 1)
RUN = {"run_id": 7, "actor": "someone"}
GENERATOR, PRODUCER = {"name": "writer", "version": "2"}, {"name": "collector", "version": "1"}


def keyed(issues, **metadata):
    return json.dumps({"metadata": {"schema_version": "1.0", "generator": GENERATOR, "run": RUN, **metadata}, "issues": issues})


def listed(items, **metadata):
    return json.dumps({"items": items, "metadata": {"producer": PRODUCER, **metadata}, "warnings": []})


def entry(title="t", state="open", **more):
    return {"title": title, "state": state, **more}


# made-up documents: (id, day written, content)
DOCUMENTS = [
    (1, 1, keyed({"o/r#1": entry("first"), "o/r#2": entry(), "o/r": entry(), "o/r#3": entry(None), "o/r#4": entry(state="Open")})),
    (2, 3, listed([entry("old", id="o/r#1"), entry("new", "closed", id="o/r#1"), entry(id=None), "text"])),
    (3, 3, keyed({"o/r#2": entry("tie, larger document")})),
    (4, 2, keyed({"o/r#2": entry("earlier, larger document")})),
    (5, 9, keyed({"o/r#1": entry("other version")}, schema_version="2.0")),
    (6, 9, keyed({"o/r#1": entry("no writer")}, generator={"name": "writer", "version": ""})),
    (7, 9, listed([entry("no writer", id="o/r#1")], producer={"name": 5, "version": "1"})),
    (8, 9, '{"items": ['),
    (9, 9, '{"neither": 1}'),
    (10, 9, "[1]"),
    (11, 4, keyed({})),
]


@pytest.fixture()
def documents(spark):
    rows = [(i, f"p{i}", DAY + dt.timedelta(days=d), c) for i, d, c in DOCUMENTS]
    random.Random(len(rows)).shuffle(rows)
    return spark.createDataFrame(rows, "snapshot_id long, path string, written_at timestamp, content string").repartition(3)


def test_newest_records_and_quarantine(documents, scratch_dir):
    merged = {r.issue_id: r for r in archive.merge_archive(documents, f"{scratch_dir}/all").collect()}
    assert {k: (r.title, r.state, r.snapshot_id, r.documents, r.first_written_at.day) for k, r in merged.items()} == {
        "o/r#1": ("new", "closed", 2, 2, 2),
        "o/r#2": ("tie, larger document", "open", 3, 3, 2),
    }
    assert merged["o/r#1"].run.asDict() == dict.fromkeys(archive.RUN_FIELDS) and merged["o/r#1"].repository_id == "o/r"
    assert merged["o/r#2"].run.asDict() == dict.fromkeys(archive.RUN_FIELDS) | {"run_id": "7", "actor": "someone"}
    refused = archive.read_outcome(documents, f"{scratch_dir}/all", archive.REFUSED_DOCUMENT).collect()
    assert {(r.snapshot_id, *r.reasons) for r in refused} == {
        (5, "schema_version"), (6, "no_writer"), (7, "no_writer"), (8, "unparseable"), (9, "unknown_shape"), (10, "unknown_shape"),
    }
    entries = archive.read_outcome(documents, f"{scratch_dir}/all", archive.REFUSED_ENTRY).collect()
    assert sorted((r.snapshot_id, r.issue_id or "", *r.reasons) for r in entries) == [
        (1, "o/r", "issue_id"), (1, "o/r#3", "title"), (1, "o/r#4", "state"), (2, "", "issue_id"), (2, "", "issue_id", "title", "state"),
    ]


def test_one_writer_only(documents, scratch_dir):
    merged = archive.merge_archive(documents, f"{scratch_dir}/one", generator="collector").collect()
    assert [(r.issue_id, r.documents) for r in merged] == [("o/r#1", 1)]
    nothing = archive.merge_archive(documents.limit(0), f"{scratch_dir}/none")
    assert nothing.count() == 0


def test_documents_above_the_size_of_a_variant(scratch_dir):
    """In a process of its own, since the shared session's memory is too small for such documents."""
    filler = "x" * 700_000
    issues = {f"o/r#{k}": entry(f"t{k}", type="Issue", repository_id="o/r", issue_number=k, body=filler) for k in range(205)}
    items = [entry(f"t{k}", id=f"o/r#{k}", body=filler) for k in range(205)]
    for number, content in enumerate((keyed(issues, generated_at="now"), listed(items))):
        assert len(content) > 140_000_000
        table = pa.table({"snapshot_id": [number], "path": ["p"], "written_at": [DAY], "content": [content]})
        os.makedirs(f"{scratch_dir}/large", exist_ok=True)
        pq.write_table(table, f"{scratch_dir}/large/{number}.parquet")
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", READ_LARGE, scratch_dir], check=True, cwd=repository, timeout=600)


READ_LARGE = """
import sys
from pyspark.sql import SparkSession
from docketeer.operators import archive, contracts
from docketeer.session import prepare_session
from docketeer.sources import snapshots

folder = sys.argv[1]
spark = SparkSession.builder.master("local[1]").config("spark.driver.memory", "6g").config("spark.ui.enabled", "false").getOrCreate()
prepare_session(spark)
large = spark.read.parquet(f"{folder}/large")
entries = snapshots.read_export_snapshots(large).groupBy("snapshot_id").count().collect()
assert sorted(map(tuple, entries)) == [(0, 205), (1, 205)], entries
assert contracts.check_issue_snapshots(large).count() == 0
broken = contracts.validate_items_contract(large)
assert broken.where("rule = 'unparseable'").count() == 0 and broken.where("path = 'items[204].url'").count() == 1
merged = archive.merge_archive(large, f"{folder}/merged")
assert merged.where("documents = 2").count() == 205
"""
