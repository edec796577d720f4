"""Audit data per issue: normalized timeline actions, last comment and the sparse record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import render
from ..sources.comments import KEPT_COMMENTS_SQL
from ..sources.listings import KEY
from ..sources.timeline import KEPT_EVENTS_SQL

# Timeline events kept as audit actions, and the detail each one carries.
LABEL_ACTIONS = ("labeled", "unlabeled")
ASSIGNEE_ACTIONS = ("assigned", "unassigned")
MILESTONE_ACTIONS = ("milestoned", "demilestoned")
STATE_ACTIONS = ("reopened", "closed")
AUDIT_ACTIONS = LABEL_ACTIONS + ASSIGNEE_ACTIONS + MILESTONE_ACTIONS + STATE_ACTIONS

EVENT_FIELDS = ("action", "timestamp", "actor", "label", "assignee", "milestone")
EVENT_STRUCT = f"struct<{','.join(f'{name}:string' for name in EVENT_FIELDS)}>"
EVENT_LIST = f"array<{EVENT_STRUCT}>"


def normalize_audit_events(timeline: DataFrame) -> DataFrame:
    """Audit actions with only the detail that fits each action; other events dropped."""
    action = F.col("event")
    return timeline.where(action.isin(*AUDIT_ACTIONS)).select(
        "event_id",
        *KEY,
        "event_pos",
        action.alias("action"),
        render.iso_utc(F.col("created_at")).alias("timestamp"),
        "actor",
        F.when(action.isin(*LABEL_ACTIONS), F.col("label")).alias("label"),
        F.when(action.isin(*ASSIGNEE_ACTIONS), F.col("assignee")).alias("assignee"),
        F.when(action.isin(*MILESTONE_ACTIONS), F.col("milestone")).alias("milestone"),
    )


def _event_struct() -> Column:
    return F.struct("action", "timestamp", "actor", "label", "assignee", "milestone")


def audit_trails(normalized: DataFrame) -> DataFrame:
    """Each issue's audit actions in timeline order (event_pos, then event_id).

    Input may hold repeated event rows; they are copies, so a set of (order, event) per key
    removes them during the same aggregation that builds the list.
    """
    entry = F.struct("event_pos", "event_id", _event_struct().alias("e"))
    return (
        normalized.groupBy(*KEY)
        .agg(F.array_sort(F.collect_set(entry)).alias("trail"))
        .select(
            *KEY,
            F.transform("trail", lambda t: t["e"]).cast(EVENT_LIST).alias("audit_events"),
            F.size("trail").cast("int").alias("event_count"),
        )
    )


def last_comments(latest_listings: DataFrame, comments: DataFrame) -> DataFrame:
    """Time and author of each issue's last comment by position (ties: greatest comment_id),
    for issues whose latest listing row reports comments."""
    reporting = latest_listings.where(F.col("comments") > 0).select(*KEY)
    return newest_comments(comments).join(reporting, KEY, "left_semi")


def newest_comments(comments: DataFrame) -> DataFrame:
    """Time and author of the last comment by position of every issue with comments."""
    last = comments.groupBy(*KEY).agg(
        F.max_by(F.struct("created_at", "author"), F.struct("comment_pos", "comment_id")).alias("c")
    )
    return last.select(
        *KEY,
        render.iso_utc(F.col("c.created_at")).alias("last_commented_at"),
        F.col("c.author").alias("last_commented_by"),
    )


def enrich_audit(latest_listings: DataFrame, last: DataFrame, trails: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Creator, closer, reported comment count, last comment and audit events per issue.

    Left joins on the issue key: missing audit data never drops an issue.  A last comment counts only
    where the issue reports comments.  ``keep`` names further columns of the issues to return."""
    base = latest_listings.select(
        *KEY,
        *keep,
        F.col("user.login").alias("created_by"),
        F.col("closed_by.login").alias("closed_by"),
        F.col("comments").alias("comments_count"),
    )
    return (
        base.join(last, KEY, "left")
        .join(trails.select(*KEY, "audit_events"), KEY, "left")
        .select(
            *KEY,
            *keep,
            "created_by",
            "closed_by",
            "comments_count",
            *[F.when(F.col("comments_count") > 0, F.col(c)).alias(c) for c in ("last_commented_at", "last_commented_by")],
            F.coalesce(F.col("audit_events"), F.array().cast(EVENT_LIST)).alias("audit_events"),
        )
    )


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def audit_record(enriched: DataFrame) -> DataFrame:
    """The sparse audit record as JSON: empty logins, a zero comment count and an empty
    event list are left out, and so are an event's missing details, but never its timestamp."""
    # null fields of a struct are omitted, null values of a map are written
    event = lambda e: F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(c).alias("key"), e[c].alias("value")) for c in EVENT_FIELDS]),
            lambda field: field["value"].isNotNull() | (field["key"] == "timestamp"),
        )
    )
    record = F.struct(
        _nonempty("created_by").alias("created_by"),
        _nonempty("closed_by").alias("closed_by"),
        F.when(F.col("comments_count") > 0, F.col("comments_count")).alias("comments_count"),
        F.col("last_commented_at"),
        F.col("last_commented_by"),
        F.when(F.size("audit_events") > 0, F.transform("audit_events", event)).alias("audit_events"),
    )
    return enriched.select(*KEY, F.to_json(record, {"ignoreNullFields": "true"}).alias("record"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

_KEPT_EVENTS = f"({KEPT_EVENTS_SQL})"

NORMALIZED_EVENTS_SQL = f"""
SELECT event_id, org, repo, number, event_pos, event AS action,
       {render.iso_utc_sql('created_at')} AS timestamp, actor,
       CASE WHEN event IN ('labeled', 'unlabeled') THEN label END AS label,
       CASE WHEN event IN ('assigned', 'unassigned') THEN assignee END AS assignee,
       CASE WHEN event IN ('milestoned', 'demilestoned') THEN milestone END AS milestone
FROM {_KEPT_EVENTS}
WHERE event IN ('labeled', 'unlabeled', 'assigned', 'unassigned', 'milestoned', 'demilestoned', 'reopened', 'closed')
"""

AUDIT_TRAILS_SQL = f"""
SELECT org, repo, number,
       list({{'action': action, 'timestamp': timestamp, 'actor': actor, 'label': label,
              'assignee': assignee, 'milestone': milestone}} ORDER BY event_pos, event_id) AS audit_events,
       CAST(count(*) AS INTEGER) AS event_count
FROM ({NORMALIZED_EVENTS_SQL})
GROUP BY org, repo, number
"""

_KEPT_COMMENTS = f"({KEPT_COMMENTS_SQL})"

LAST_COMMENTS_SQL = f"""
SELECT c.org, c.repo, c.number, {render.iso_utc_sql('c.created_at')} AS last_commented_at,
       c.author AS last_commented_by
FROM {_KEPT_COMMENTS} c
JOIN {render.latest_rows_sql()} l ON l.org = c.org AND l.repo = c.repo AND l.number = c.number
WHERE l.comments > 0
QUALIFY row_number() OVER (PARTITION BY c.org, c.repo, c.number ORDER BY c.comment_pos DESC, c.comment_id DESC) = 1
"""

ENRICHED_AUDIT_SQL = f"""
SELECT l.org, l.repo, l.number, l."user".login AS created_by, l.closed_by.login AS closed_by,
       l.comments AS comments_count, c.last_commented_at, c.last_commented_by,
       coalesce(a.audit_events, []) AS audit_events
FROM {render.latest_rows_sql()} l
LEFT JOIN ({LAST_COMMENTS_SQL}) c ON c.org = l.org AND c.repo = l.repo AND c.number = l.number
LEFT JOIN ({AUDIT_TRAILS_SQL}) a ON a.org = l.org AND a.repo = l.repo AND a.number = l.number
"""
