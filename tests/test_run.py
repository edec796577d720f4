"""The harvest job: written documents read back equal to the query results."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys

from docketeer.plans import queries as q
from docketeer.plans.run import latest_run_dir, run_harvest


def _one_file(folder: str) -> str:
    files = [f for f in glob.glob(os.path.join(folder, "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1, files
    return files[0]


# configuration 5 of the test tables resolves every repository; configuration 1 does not
RESOLVED_CONFIG = 5
UNRESOLVED_CONFIG = 1


def test_second_run_supersedes_first(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    _, first = run_harvest(spark, sf001, out, config_id=RESOLVED_CONFIG)
    _, second = run_harvest(spark, sf001, out, config_id=RESOLVED_CONFIG)
    assert first != second and os.path.isdir(first)
    assert latest_run_dir(spark, out).endswith(os.path.basename(second))


def test_unreadable_configuration_writes_nothing(spark, sf001, scratch_dir):
    bad = spark.read.parquet(os.path.join(sf001, "scope_configs.parquet")).where("repositories_json = '42'")
    config_id = bad.first()["config_id"]
    out = os.path.join(scratch_dir, "out")
    verdict, run_dir = run_harvest(spark, sf001, out, config_id=config_id)
    assert run_dir is None and not verdict["succeeded"] and not os.path.exists(out)


def test_unresolved_repository_stops_before_writing(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    verdict, run_dir = run_harvest(spark, sf001, out, config_id=UNRESOLVED_CONFIG)
    assert run_dir is None and not verdict["succeeded"]
    verdict, run_dir = run_harvest(spark, sf001, out, config_id=UNRESOLVED_CONFIG, stop_on_missing=False)
    assert run_dir is not None and os.path.isdir(os.path.join(run_dir, "rejected"))
    missing = spark.read.json(os.path.join(run_dir, "missing")).count()
    assert missing == q.missing_repositories(spark, sf001).where(f"config_id = {UNRESOLVED_CONFIG}").count() > 0


WRITE_LARGE = """
import sys
from pyspark.sql import SparkSession
from docketeer.plans import queries

folder = sys.argv[1]
spark = SparkSession.builder.master("local[1]").config("spark.driver.memory", "850m").config("spark.ui.enabled", "false").getOrCreate()
queries.export_items_document(spark, f"{folder}/tables").write.parquet(f"{folder}/large")
"""


def test_rejected_configuration_entries_are_written_apart(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "rejects")
    parsed = q.parse_scope_config(spark, sf001, out_dir=out)
    written = spark.read.json(out)
    assert written.count() == parsed.where("status <> 'ok'").count() > 0
    assert {r["status"] for r in written.select("status").distinct().collect()} == {"rejected", "bad_config"}


def test_lines_layout_reads_back(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    _, run_dir = run_harvest(spark, sf001, out, config_id=RESOLVED_CONFIG, lines=True)
    items = spark.read.json(os.path.join(run_dir, "items", "items"))
    expected = q.collect_doc_items(spark, sf001, RESOLVED_CONFIG)
    assert items.count() == expected.count()
    assert {r["id"] for r in items.select("id").collect()} == {r["id"] for r in expected.select("id").collect()}
    envelope = json.loads(open(_one_file(os.path.join(run_dir, "items", "metadata.json")), encoding="utf-8").read())
    assert envelope["warnings"] == [] and envelope["metadata"]["original_metadata"]["schema_version"] == "1.0.0"


def test_command_line_exit_status(spark, sf001, scratch_dir):
    from docketeer.plans.run import main

    out = os.path.join(scratch_dir, "cli")
    expected = 0 if q.run_verdict(spark, sf001, RESOLVED_CONFIG).first()["succeeded"] else 1
    assert main(["--tables", sf001, "--out", out, "--config-id", str(RESOLVED_CONFIG), "--lines"]) == expected
    assert latest_run_dir(spark, out) is not None
    assert main(["--tables", sf001, "--out", out, "--config-id", str(UNRESOLVED_CONFIG)]) == 1
