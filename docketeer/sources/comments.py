"""Issue comments, dropped per issue when a comment page failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .listings import KEY


def failed_issues(fetch_errors: DataFrame, kind: str) -> DataFrame:
    """Issue keys with a failed page of the given kind."""
    return fetch_errors.where((F.col("kind") == kind) & F.col("number").isNotNull()).select(*KEY)


def comment_rows(issue_comments: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """Comments of issues that lost no comment page; repeated rows not yet removed."""
    return issue_comments.join(failed_issues(fetch_errors, "comments"), KEY, "left_anti").select(
        *KEY, "comment_id", "comment_pos", "created_at", F.col("user.login").alias("author")
    )


def scan_comments(issue_comments: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """One row per distinct comment of an issue whose comment pages all landed."""
    return comment_rows(issue_comments, fetch_errors).distinct()


# Reference SQL (DuckDB) for scan_comments.
KEPT_COMMENTS_SQL = """
SELECT DISTINCT c.org, c.repo, c.number, c.comment_id, c.comment_pos, c.created_at, c."user".login AS author
FROM issue_comments c
WHERE NOT EXISTS (
  SELECT 1 FROM fetch_errors e
  WHERE e.kind = 'comments' AND e.org = c.org AND e.repo = c.repo AND e.number = c.number)
"""
