"""Results do not depend on how the landing tables are ordered or split into files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketeer.plans import queries as q
from docketeer.tables import LANDING_TABLES

from .compare import spark_rows

QUERIES = [
    "dedup_issues", "collect_doc_items", "consolidate_issues", "statuses_per_issue", "scan_board_items",
    "audit_trails", "last_comments", "enrich_audit", "scan_timeline", "issue_version_history",
    "timeline_order_anomalies", "label_drift", "top_commenters_per_repo", "sample_issues_for_review",
    "criteria_history", "board_status_changes", "read_export_snapshots",
]


@pytest.fixture(scope="module")
def shuffled_root(odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shuffled"))
    for name in LANDING_TABLES:
        rows = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        order = pa.array(sorted(range(rows.num_rows), key=lambda i: (i * 7_919) % 10_007, reverse=True))
        shuffled = rows.take(order)
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        step = max(1, -(-rows.num_rows // 3))
        for part in range(3):
            pq.write_table(shuffled.slice(part * step, step), os.path.join(folder, f"part-{part}.parquet"))
    return root


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_on_shuffled_files(spark, odd, shuffled_root, name):
    fn = getattr(q, name)
    assert spark_rows(fn(spark, odd)) == spark_rows(fn(spark, shuffled_root))
