"""What a harvest has to read again before it is complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.board_items import page_items, read_is_complete
from ..sources.catalog import REPOSITORY_BOARDS_SQL, failure_reason, failure_reason_sql, scan_repository_boards
from ..sources.listings import KEY

LOOKUPS = ("repository", "projects", "fields")


def _repairs(rows: DataFrame, **known: Column | str) -> DataFrame:
    """``rows`` in the columns of the plan; those that are not ``known`` are null."""
    kinds = {"kind": "string", "org": "string", "repo": "string", "number": "long", "project_id": "string",
             "from_page": "int", "failures": "long", "not_found": "boolean"}
    value = lambda name: F.col(name) if name in rows.columns else known.get(name, F.lit(None))
    return rows.select(*[value(name).cast(kind).alias(name) for name, kind in kinds.items()])


def plan_harvest_repairs(fetch_errors: DataFrame, catalog_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """One row per thing to read again, with the first page to read where earlier pages stay valid.

    Comments and listings are read from the start, since their pages shift; timelines only grow, so they
    go on at the first failed page.  A repository or board lookup is repeated when no answer to it was
    usable, a board when its newest read is incomplete or it was never read."""
    not_found = F.coalesce(F.bool_or(F.col("http_status") == 404), F.lit(False)).alias("not_found")
    failures = F.count("*").alias("failures")

    per_issue = fetch_errors.where(F.col("kind").isin("comments", "events")).groupBy("kind", *KEY).agg(
        F.min(F.when(F.col("kind") == "events", F.col("page_no"))).alias("from_page"), failures, not_found
    )
    listings = fetch_errors.where(F.col("kind") == "issues").groupBy("kind", "org", "repo").agg(failures, not_found)

    usable = failure_reason(F.col("http_status"), F.col("payload")).isNull()
    lookups = (
        catalog_pages.where(F.col("kind").isin(*LOOKUPS))
        .groupBy("kind", "org", "repo", "project_id")
        .agg(F.count_if(usable).alias("usable"), failures, not_found)
        .where("usable = 0")
    )

    reads = page_items(item_pages, "http_status").groupBy("project_id", "fetch_id").agg(
        read_is_complete().alias("complete"), F.count_if("failed").alias("failures"), not_found
    )
    newest = reads.groupBy("project_id").agg(F.max_by(F.struct("complete", "failures", "not_found"), "fetch_id").alias("read"))
    broken = newest.where("not read.complete").select("project_id", "read.failures", "read.not_found")
    boards = scan_repository_boards(catalog_pages).select("project_id").distinct()
    unread = boards.join(newest, "project_id", "left_anti")

    plan = _repairs(per_issue)
    for rows in (
        _repairs(listings),
        _repairs(lookups),
        _repairs(broken, kind=F.lit("items")),
        _repairs(unread, kind=F.lit("items"), failures=F.lit(0), not_found=F.lit(False)),
    ):
        plan = plan.unionByName(rows)
    return plan


# Reference SQL (DuckDB).
HARVEST_REPAIRS_SQL = f"""
WITH pages AS (SELECT *, {failure_reason_sql()} AS reason FROM item_pages),
newest AS (SELECT * FROM pages p WHERE fetch_id = (SELECT max(fetch_id) FROM item_pages i WHERE i.project_id = p.project_id))
SELECT kind, org, repo, number, NULL AS project_id, CASE WHEN kind = 'events' THEN min(page_no) END AS from_page,
       count(*) AS failures, count(*) FILTER (WHERE http_status = 404) > 0 AS not_found
FROM fetch_errors WHERE kind IN ('comments', 'events') GROUP BY kind, org, repo, number
UNION ALL
SELECT kind, org, repo, NULL, NULL, NULL, count(*), count(*) FILTER (WHERE http_status = 404) > 0
FROM fetch_errors WHERE kind = 'issues' GROUP BY kind, org, repo
UNION ALL
SELECT kind, org, repo, NULL, project_id, NULL, count(*), count(*) FILTER (WHERE http_status = 404) > 0
FROM catalog_pages WHERE kind IN ('repository', 'projects', 'fields')
GROUP BY kind, org, repo, project_id HAVING count(*) = count({failure_reason_sql()})
UNION ALL
SELECT 'items', NULL, NULL, NULL, project_id, NULL, count(reason), count(*) FILTER (WHERE http_status = 404) > 0
FROM newest GROUP BY project_id
HAVING count(reason) > 0 OR max(page_no) - min(page_no) + 1 <> count(DISTINCT page_no)
    OR arg_max(coalesce(json_extract_string(CASE WHEN reason IS NULL THEN payload END, '$.data.node.items.pageInfo.hasNextPage'), ''),
               (page_no, page_id)) <> 'false'
UNION ALL
SELECT DISTINCT 'items', NULL, NULL, NULL, project_id, NULL::INTEGER, 0, FALSE
FROM ({REPOSITORY_BOARDS_SQL}) b WHERE NOT EXISTS (SELECT 1 FROM item_pages i WHERE i.project_id = b.project_id)
"""
