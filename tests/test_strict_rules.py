"""Hand-written cases for rules that the landed tables do not exercise; all inputs are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from docketeer.functions.json_text import is_json, parse_json
from docketeer.operators import contracts, projects, quality
from docketeer.plans import queries as q
from docketeer.sources import catalog, config


def test_json_text_is_one_whole_value(spark):
    cases = {
        "[1]": True, ' {"a": 1} ': True, "null": True, '"x"': True, "": False, "[1] more": False, '{"a":1}}': False,
        "1, 2": False, "1],[2": False, '1, "v": 2': False, '1},{"v":2': False, "[1": False,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json(F.col("t")), parse_json(F.col("t")).isNotNull()).collect()
    assert {r[0]: r[1] for r in rows} == cases
    assert {r[0]: r[2] for r in rows} == cases


def test_text_after_a_configuration_makes_it_unreadable(spark):
    entry = '[{"organization-name": "o", "repository-name": "r"}]'
    configs = spark.createDataFrame([(1, entry), (2, entry + " trailing"), (3, "[]")], "config_id long, repositories_json string")
    parsed = config.parse_scope_config(configs)
    assert {(r.config_id, r.status) for r in parsed.collect()} == {(1, "ok"), (2, "bad_config")}
    missing = spark.createDataFrame([], "config_id long")
    report = {r.config_id: (r.readable, r.entries) for r in quality.config_scope_report(configs, parsed, missing).collect()}
    assert report == {1: (True, 1), 2: (False, 0), 3: (True, 0)}


def test_text_after_a_response_makes_it_unparseable(spark):
    reason = catalog.failure_reason(F.lit(200), F.col("t"))
    rows = spark.createDataFrame([('{"data":{}}garbage',), ('{"data":{}}',)], "t string").select(reason).collect()
    assert [r[0] for r in rows] == ["unparseable", None]


def test_a_null_option_name_hides_no_later_field(spark):
    frame = spark.createDataFrame(
        [(["High"], {"Status": ["Todo", None], "Priority": ["High"]})], "v array<string>, o map<string,array<string>>"
    )
    row = frame.select(*projects._resolved(F.col("v"), F.col("o"))).first()
    assert (row.status, row.priority) == (None, "High")


def test_absent_nullable_keys_violate_the_items_contract(spark):
    content = json.dumps({"items": [], "metadata": {}, "warnings": []})
    frame = spark.createDataFrame([(1, "p", content)], "snapshot_id long, path string, content string")
    paths = {r.path for r in contracts.validate_items_contract(frame).collect()}
    nullable = {path for path, rule in contracts.METADATA_FIELDS if rule.endswith("?") and not rule.endswith("??")}
    assert nullable and nullable <= paths


def test_a_stopped_run_raises_and_names_the_repositories(spark, sf001, scratch_dir):
    with pytest.raises(ValueError, match="was not harvested: .+/.+"):
        q.collect_doc_items(spark, sf001, out_dir=scratch_dir + "/out")
