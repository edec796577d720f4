"""Run checks: unresolved repositories, validity split, verdict and landing-table health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import render
from ..sources.board_items import BOARD_ITEMS_SQL, NEWEST_BOARD_ITEMS_SQL
from ..sources.catalog import failure_reason, failure_reason_sql
from ..sources.config import OK_ENTRIES_SQL, PARSED_CONFIG_SQL
from ..sources.listings import KEY
from .issues import is_doc_feed, rejection_reason


def missing_repositories(entries: DataFrame, catalog_pages: DataFrame) -> DataFrame:
    """Configured repositories without a successful lookup: 'not_found' (404), 'error'
    (responses, none 200 or 404) or 'no_response'.  ``entries`` carries config_id."""
    lookups = (
        catalog_pages.where(F.col("kind") == "repository")
        .groupBy("org", "repo")
        .agg(
            F.max(F.col("http_status") == 200).alias("found"),
            F.max(F.col("http_status") == 404).alias("not_found"),
        )
    )
    wanted = entries.where(F.col("status") == "ok").select("config_id", "org", "repo").distinct()
    joined = wanted.join(lookups, ["org", "repo"], "left")
    return joined.where(~F.coalesce(F.col("found"), F.lit(False))).select(
        "config_id",
        "org",
        "repo",
        F.when(F.col("found").isNull(), "no_response").when(F.col("not_found"), "not_found").otherwise("error").alias("reason"),
    )


def split_valid_issues(consolidated: DataFrame) -> DataFrame:
    """Whether each consolidated issue can be exported, and why not."""
    reason = rejection_reason(F.col("org"), F.col("repo"), F.col("title"), F.col("number"))
    return consolidated.select(*KEY, reason.isNull().alias("valid"), reason.alias("reason"))


def run_verdict(config_id: int, consolidated: DataFrame, readable: bool) -> DataFrame:
    """One row: exported, rejected, with_errors and whether the run succeeds."""
    reason = rejection_reason(F.col("org"), F.col("repo"), F.col("title"), F.col("number"))
    counts = consolidated.agg(
        F.count_if(reason.isNull()).alias("exported"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        F.count_if(reason.isNull() & (F.size("errors") > 0)).alias("with_errors"),
    )
    if not readable:
        counts = counts.select(*[F.lit(0).cast("bigint").alias(c) for c in ("exported", "rejected", "with_errors")])
    return counts.select(
        F.lit(config_id).cast("bigint").alias("config_id"),
        "exported",
        "rejected",
        "with_errors",
        (F.lit(readable) & (F.col("rejected") == 0) & (F.col("with_errors") == 0)).alias("succeeded"),
    )


def config_scope_report(scope_configs: DataFrame, parsed: DataFrame, missing: DataFrame) -> DataFrame:
    """Per configuration: readable flag and counts of entries by outcome, also for an empty list."""
    first_seen = Window.partitionBy("config_id", "org", "repo").orderBy("entry_pos")
    ok = parsed.where(F.col("status") == "ok").select(
        "config_id", (F.row_number().over(first_seen) > 1).alias("dup")
    )
    dups = ok.groupBy("config_id").agg(F.count_if("dup").alias("duplicates"))
    miss = missing.groupBy("config_id").agg(F.count("*").alias("missing"))
    per = parsed.groupBy("config_id").agg(
        (F.count_if(F.col("status") == "bad_config") == 0).alias("readable"),
        F.count_if(F.col("entry_pos").isNotNull()).alias("entries"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    return (
        scope_configs.select("config_id")
        .join(per, "config_id", "left")
        .join(dups, "config_id", "left")
        .join(miss, "config_id", "left")
        .select(
            "config_id",
            F.coalesce("readable", F.lit(True)).alias("readable"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("entries", "ok", "rejected")],
            F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        )
    )


def failed_fetch_summary(fetch_errors: DataFrame, item_pages: DataFrame, catalog_pages: DataFrame) -> DataFrame:
    """Failed page requests per kind, repository and status."""
    errs = fetch_errors.select("kind", "org", "repo", "http_status", "number")
    items = item_pages.where(failure_reason(F.col("http_status"), F.col("payload")).isNotNull()).select(
        F.lit("items").alias("kind"),
        F.lit(None).cast("string").alias("org"),
        F.lit(None).cast("string").alias("repo"),
        "http_status",
        F.lit(None).cast("bigint").alias("number"),
    )
    cat = catalog_pages.where(failure_reason(F.col("http_status"), F.col("payload")).isNotNull()).select(
        "kind", "org", "repo", "http_status", F.lit(None).cast("bigint").alias("number")
    )
    return (
        errs.unionByName(items)
        .unionByName(cat)
        .groupBy("kind", "org", "repo", "http_status")
        .agg(F.count("*").alias("failures"), F.count_distinct("number").alias("issues"))
    )


def duplicate_row_report(listings: DataFrame, comments: DataFrame, events: DataFrame) -> DataFrame:
    """Rows, distinct ids and repeated ids of each landing table with an id column."""

    def report(df: DataFrame, name: str, id_col: str) -> DataFrame:
        per_id = df.groupBy(id_col).agg(F.count("*").alias("n"))
        return per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count("*").alias("distinct_ids"),
            F.count_if(F.col("n") > 1).alias("repeated_ids"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_ids",
            "repeated_ids",
            (F.col("rows") - F.col("distinct_ids")).alias("extra_rows"),
        )

    return (
        report(listings, "issue_listings", "listing_id")
        .unionByName(report(comments, "issue_comments", "comment_id"))
        .unionByName(report(events, "issue_events", "event_id"))
    )


def landed_issue_keys(issue_listings: DataFrame, doc_only: bool = False) -> DataFrame:
    """Distinct issue keys of the listings (documentation feeds only if asked)."""
    rows = issue_listings.where(is_doc_feed(F.col("query_label"))) if doc_only else issue_listings
    return rows.select(*KEY).distinct()


def orphan_board_items(board_items: DataFrame, issue_listings: DataFrame) -> DataFrame:
    """Board items that point to no landed issue, with the reason."""
    orphans = board_items.join(landed_issue_keys(issue_listings), KEY, "left_anti")
    return orphans.select(
        "fetch_id",
        "item_pos",
        "project_id",
        *KEY,
        F.when((F.col("number") == 0) | (F.col("repo") == ""), "empty_content").otherwise("not_harvested").alias("reason"),
    )


def board_item_coverage(newest_items: DataFrame, issue_listings: DataFrame) -> DataFrame:
    """Per board, items and the share that point to harvested documentation issues."""
    docs = landed_issue_keys(issue_listings, doc_only=True).withColumn("hit", F.lit(True))
    joined = newest_items.join(docs, KEY, "left")
    return (
        joined.groupBy("project_id")
        .agg(F.count("*").alias("items"), F.count_if(F.col("hit").isNotNull()).alias("linked"))
        .withColumn("share", F.col("linked") / F.col("items"))
    )


def comment_count_mismatch(latest_listings: DataFrame, issue_comments: DataFrame) -> DataFrame:
    """Issues whose latest reported comment count differs from the landed comments."""
    landed = issue_comments.groupBy(*KEY).agg(F.count_distinct("comment_id").alias("landed"))
    joined = latest_listings.select(*KEY, F.col("comments").alias("reported")).join(landed, KEY, "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return joined.where(F.col("reported") != landed_n).select(
        *KEY, "reported", landed_n.alias("landed"), (F.col("reported") - landed_n).alias("difference")
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------

DUPLICATE_ROWS_SQL = """
SELECT table_name, sum(n) AS rows, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids,
       sum(n) - count(*) AS extra_rows
FROM (
  SELECT 'issue_listings' AS table_name, listing_id AS id, count(*) AS n FROM issue_listings GROUP BY listing_id
  UNION ALL SELECT 'issue_comments', comment_id, count(*) FROM issue_comments GROUP BY comment_id
  UNION ALL SELECT 'issue_events', event_id, count(*) FROM issue_events GROUP BY event_id)
GROUP BY table_name
"""

COMMENT_COUNT_MISMATCH_SQL = f"""
SELECT l.org, l.repo, l.number, l.comments AS reported, coalesce(c.n, 0) AS landed,
       l.comments - coalesce(c.n, 0) AS difference
FROM {render.latest_rows_sql()} l
LEFT JOIN (SELECT org, repo, number, count(DISTINCT comment_id) AS n FROM issue_comments GROUP BY ALL) c
  ON c.org = l.org AND c.repo = l.repo AND c.number = l.number
WHERE l.comments <> coalesce(c.n, 0)
"""

FAILED_FETCHES_SQL = f"""
SELECT kind, org, repo, http_status, count(*) AS failures, count(DISTINCT number) AS issues
FROM (
  SELECT kind, org, repo, http_status, number FROM fetch_errors
  UNION ALL
  SELECT 'items', NULL, NULL, http_status, NULL FROM item_pages WHERE ({failure_reason_sql()}) IS NOT NULL
  UNION ALL
  SELECT kind, org, repo, http_status, NULL FROM catalog_pages WHERE ({failure_reason_sql()}) IS NOT NULL)
GROUP BY kind, org, repo, http_status
"""

MISSING_REPOSITORIES_SQL = f"""
SELECT w.config_id, w.org, w.repo,
       CASE WHEN l.org IS NULL THEN 'no_response' WHEN l.not_found THEN 'not_found' ELSE 'error' END AS reason
FROM (SELECT DISTINCT config_id, org, repo FROM {OK_ENTRIES_SQL}) w
LEFT JOIN (SELECT org, repo, bool_or(http_status = 200) AS found, bool_or(http_status = 404) AS not_found
           FROM catalog_pages WHERE kind = 'repository' GROUP BY org, repo) l
  ON l.org = w.org AND l.repo = w.repo
WHERE NOT coalesce(l.found, false)
"""

CONFIG_SCOPE_REPORT_SQL = f"""
WITH p AS ({PARSED_CONFIG_SQL}),
dups AS (SELECT config_id, count(*) FILTER (WHERE rn > 1) AS duplicates
         FROM (SELECT config_id, row_number() OVER (PARTITION BY config_id, org, repo ORDER BY entry_pos) AS rn
               FROM p WHERE status = 'ok')
         GROUP BY config_id),
miss AS (SELECT config_id, count(*) AS missing FROM ({MISSING_REPOSITORIES_SQL}) GROUP BY config_id)
SELECT c.config_id, count(*) FILTER (WHERE status = 'bad_config') = 0 AS readable,
       count(entry_pos) AS entries, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       coalesce(any_value(d.duplicates), 0) AS duplicates, coalesce(any_value(m.missing), 0) AS missing
FROM scope_configs c LEFT JOIN p ON p.config_id = c.config_id
LEFT JOIN dups d ON d.config_id = c.config_id LEFT JOIN miss m ON m.config_id = c.config_id
GROUP BY c.config_id
"""

ORPHAN_BOARD_ITEMS_SQL = f"""
SELECT fetch_id, item_pos, project_id, org, repo, number,
       CASE WHEN number = 0 OR repo = '' THEN 'empty_content' ELSE 'not_harvested' END AS reason
FROM ({BOARD_ITEMS_SQL}) i
WHERE NOT EXISTS (SELECT 1 FROM issue_listings l WHERE l.org = i.org AND l.repo = i.repo AND l.number = i.number)
"""

BOARD_ITEM_COVERAGE_SQL = f"""
SELECT project_id, count(*) AS items, count(*) FILTER (WHERE hit) AS linked,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM (SELECT i.project_id,
             EXISTS (SELECT 1 FROM issue_listings l
                     WHERE l.org = i.org AND l.repo = i.repo AND l.number = i.number
                       AND list_contains({render.DOC_LABELS_SQL}, l.query_label)) AS hit
      FROM ({NEWEST_BOARD_ITEMS_SQL}) i)
GROUP BY project_id
"""
