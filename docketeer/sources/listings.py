"""Issue listing rows as landed from the label queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["org", "repo", "number"]


def label_names(labels):
    """Label objects to their names, in the given order (a null name stays null)."""
    return F.transform(labels, lambda lb: lb["name"])


def per_listing(issue_listings, *columns):
    """One row per listing_id of the given columns, computed on each landed row first.

    Rows equal in listing_id are copies of one retried page, so removing them is a
    ``distinct`` over the derived columns: a hash aggregation that merges copies map-side
    and shuffles only the derived values, never whole listing rows or bodies."""
    return issue_listings.select(F.col("listing_id"), *columns).distinct()


def scan_issue_listings(issue_listings: DataFrame) -> DataFrame:
    """Typed issue rows: label names, author and closer logins, reported comment count."""
    return issue_listings.select(
        "listing_id",
        "org",
        "repo",
        "query_label",
        "number",
        "title",
        "state",
        "html_url",
        "body",
        label_names(F.col("labels")).alias("labels"),
        "created_at",
        "updated_at",
        "closed_at",
        F.col("user.login").alias("created_by"),
        F.col("closed_by.login").alias("closed_by"),
        F.col("comments").alias("comments_count"),
    )


# Reference SQL (DuckDB) for scan_issue_listings.
TYPED_LISTINGS_SQL = """
SELECT listing_id, org, repo, query_label, number, title, state, html_url, body,
       list_transform(labels, lambda l: l.name) AS labels,
       created_at, updated_at, closed_at,
       "user".login AS created_by, closed_by.login AS closed_by, comments AS comments_count
FROM issue_listings
"""
