"""Timeline events, cut at the first failed events page of each issue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .listings import KEY


def event_rows(issue_events: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """Events on pages before each issue's first failed events page; repeats not removed."""
    first_failed = (
        fetch_errors.where((F.col("kind") == "events") & F.col("number").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("page_no").alias("failed_page"))
    )
    kept = issue_events.join(first_failed, KEY, "left").where(
        F.col("failed_page").isNull() | (F.col("page_no") < F.col("failed_page"))
    )
    return kept.select(
        *KEY,
        "event_id",
        "event_pos",
        "event",
        "created_at",
        F.col("actor.login").alias("actor"),
        F.col("label.name").alias("label"),
        F.col("assignee.login").alias("assignee"),
        F.col("milestone.title").alias("milestone"),
    )


def scan_timeline(issue_events: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """One row per distinct event kept by ``event_rows`` (copies share every value, so a
    hash ``distinct`` removes them)."""
    return event_rows(issue_events, fetch_errors).distinct()


# Reference SQL (DuckDB) for scan_timeline.
KEPT_EVENTS_SQL = """
SELECT DISTINCT t.org, t.repo, t.number, t.event_id, t.event_pos, t.event, t.created_at,
       t.actor.login AS actor, t.label.name AS label, t.assignee.login AS assignee,
       t.milestone.title AS milestone
FROM issue_events t
LEFT JOIN (SELECT org, repo, number, min(page_no) AS f FROM fetch_errors
           WHERE kind = 'events' GROUP BY org, repo, number) e
  ON e.org = t.org AND e.repo = t.repo AND e.number = t.number
WHERE e.f IS NULL OR t.page_no < e.f
"""
