"""Incremental refresh of a keyed issue table from newly landed listing rows.

Listing rows are applied in batches of one fetch day.  The table keeps, per issue key, the
row with the greatest updated_at, then the greatest fetched_at, then the smallest
listing_id.  That rule is a maximum, so merging batch by batch in any split gives the same
table as applying it to all rows at once, and applying a batch twice changes nothing.

The table is a keyed log (``streaming.keyed_log``): each run writes the pending days'
per-key winners in one job, records each applied day, and the current table is the
per-key winner over everything recorded.  A stopped run leaves only unrecorded files, and
the next run resumes from the recorded days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.listings import KEY, label_names
from ..streaming import keyed_log
from ..streaming.jobs import version_order
from ..tables import read_table

TABLE_SCHEMA = (
    "org string, repo string, number bigint, title string, state string, labels array<string>, "
    "updated_at timestamp, closed_at timestamp, listing_id bigint, fetched_at timestamp"
)
DAY_SCHEMA = "day string, row_count bigint, content string"
COLUMNS = ["org", "repo", "number", "title", "state", "labels", "updated_at", "closed_at", "listing_id"]


def _order():
    return version_order(F.col("updated_at"), F.col("fetched_at"), F.col("listing_id"))


def batch_of(fetched_at) -> F.Column:
    """The batch a listing row belongs to: its UTC fetch day."""
    return F.concat(F.lit("b-"), F.date_format(fetched_at, "yyyy-MM-dd"))


def winners(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group, the winning listing row in the table's shape."""
    shaped = rows.select(
        *by,
        *[c for c in KEY if c not in by],
        "title", "state", label_names(F.col("labels")).alias("labels"),
        "updated_at", "closed_at", "listing_id", "fetched_at",
    )
    return keyed_log.latest_per_key(shaped, by, _order())


def apply_batches(listings: DataFrame, table_dir: str, skip_recorded: bool = True, compact_every: int = 64) -> list[str]:
    """Merge the fetch days of ``listings`` into the table and return the applied days.

    By default a day is merged when its rows differ from all that were recorded for it, so rows
    that land late for an older day are found.  With ``skip_recorded=False`` every day of
    ``listings`` is merged, for callers that pass only newly landed rows.  Each time the number of
    recorded days passes a multiple of ``compact_every`` the table is folded, so reads stay
    proportional to the table rather than to its history."""
    spark = listings.sparkSession
    staged = listings.withColumn(keyed_log.BATCH_COL, batch_of(F.col("fetched_at")))
    content = F.sum(F.xxhash64("listing_id", "updated_at", "state", "title").cast("decimal(38,0)")).cast("string")
    days = {(r[0], r[1], r[2]) for r in staged.groupBy(keyed_log.BATCH_COL).agg(F.count("*"), content).collect()}
    done = keyed_log.committed_batches(spark, table_dir)
    if skip_recorded:
        days -= {tuple(r) for r in keyed_log.markers(spark, f"{table_dir}/_days", DAY_SCHEMA).distinct().collect()}
    pending = sorted(day for day, _, _ in days)
    if not pending:
        return []
    rows = staged.where(F.col(keyed_log.BATCH_COL).isin(pending))
    keyed_log.commit_batches(table_dir, winners(rows, [keyed_log.BATCH_COL, *KEY]), pending)
    # recorded after the merge: a job that stops in between merges the days again, which changes nothing
    spark.createDataFrame(sorted(days), DAY_SCHEMA).coalesce(1).write.json(f"{table_dir}/_days/{uuid.uuid4().hex}")
    before, after = len(done - set(pending)), len(done | set(pending))
    if before // compact_every != after // compact_every:
        compact_table(spark, table_dir)
    return pending


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed issue table as of the recorded batches."""
    rows = keyed_log.read_rows(spark, table_dir, TABLE_SCHEMA).drop(keyed_log.BATCH_COL)
    return keyed_log.latest_per_key(rows, KEY, _order()).select(*COLUMNS)


def compact_table(spark: SparkSession, table_dir: str) -> str | None:
    """Fold the recorded batches into one copy of the table (see ``keyed_log.compact``)."""
    return keyed_log.compact(spark, table_dir, TABLE_SCHEMA, KEY, _order())


def refresh_issue_table(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge the landed listing rows of ``root`` into the keyed issue table and return it."""
    state_dir = state_dir or job_dir(spark, "refresh_issue_table", root)
    table_dir = f"{state_dir}/table"
    apply_batches(read_table(spark, root, "issue_listings"), table_dir)
    return current_table(spark, table_dir)


# Reference SQL (DuckDB) of the refreshed table over all landed rows.
REFRESHED_TABLE_SQL = """
SELECT org, repo, number, title, state, list_transform(labels, lambda x: x.name) AS labels,
       updated_at, closed_at, listing_id
FROM issue_listings
QUALIFY row_number() OVER (PARTITION BY org, repo, number ORDER BY updated_at DESC, fetched_at DESC, listing_id) = 1
"""
