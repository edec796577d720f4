"""Physical plan checks: what a query must never do at scale."""

from __future__ import annotations

import pytest

from docketeer.operators import bodies
from docketeer.plans import queries as q
from docketeer.tables import read_table


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_body_extraction_is_projection_only(spark, sf001):
    rows = read_table(spark, sf001, "issue_listings").select("listing_id", "body")
    plan = planned(bodies.with_structure(rows))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    ["collect_doc_items", "statuses_per_issue", "enrich_audit", "timeline_order_anomalies",
     "criteria_history", "board_status_changes", "label_drift", "snapshot_drift"],
)
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = planned(getattr(q, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = planned(q.dedup_issues(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "DataFilters: [query_label" in scan or "PushedFilters: [In(query_label" in scan
    assert "ReadSchema: struct<listing_id:bigint,org:string,repo:string,query_label:string,number:bigint>" in scan


def test_copies_are_removed_without_sorting_rows(spark, sf001):
    plan = planned(q.structure_bodies(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_configuration_entries_are_broadcast(spark, sf001):
    plan = executed_plan(q.scope_issues(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_unused_audit_join_is_pruned(spark, sf001):
    # the items of a run never read audit data, so no comment or event scan may appear
    plan = planned(q.collect_doc_items(spark, sf001))
    assert "issue_comments" not in plan and "issue_events" not in plan
