"""Every issue as it stood at any time, replayed from its timeline."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import render
from ..session import ship_package
from ..sources.listings import KEY
from ..sources.timeline import KEPT_EVENTS_SQL
from .activity import latest_doc_issues
from .audit import ASSIGNEE_ACTIONS, AUDIT_ACTIONS, LABEL_ACTIONS, MILESTONE_ACTIONS

PERIODS = pa.schema([
    ("org", pa.string()), ("repo", pa.string()), ("number", pa.int64()), ("valid_from", pa.int64()), ("valid_to", pa.int64()),
    ("state", pa.string()), ("labels", pa.list_(pa.string())), ("assignees", pa.list_(pa.string())), ("milestone", pa.string()),
])


def replay(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Periods without change from rows (org, repo, number, time, action, detail) in order.

    An issue's first row has no action and tells when the issue was opened; issues without one are left
    out.  Only the issue's present state is held, however long its timeline is."""
    for issue, events in groupby(rows, key=lambda row: row[:3]):
        opened = next(events)
        if opened[4] is not None:
            continue
        state, milestone, labels, assignees = "open", None, set(), set()
        shown = since = None
        for moment, together in groupby(chain([opened], events), key=lambda row: max(row[3], opened[3])):
            for *_, action, detail in together:
                if action in ("closed", "reopened"):
                    state = "closed" if action == "closed" else "open"
                elif action == "demilestoned":
                    milestone = None
                elif detail is None:
                    continue
                elif action == "milestoned":
                    milestone = detail
                else:
                    names = labels if action in LABEL_ACTIONS else assignees
                    (names.add if action in ("labeled", "assigned") else names.discard)(detail)
            now = (state, sorted(labels), sorted(assignees), milestone)
            if now != shown:
                if shown is not None:
                    yield (*issue, since, moment, *shown)
                shown, since = now, moment
        yield (*issue, since, None, *shown)


def replay_issue_history(issue_listings: DataFrame, timeline: DataFrame) -> DataFrame:
    """One row per period in which a documentation issue's state, labels, assignees and milestone stayed
    the same; the last period has no end.

    Events before the issue was opened take effect when it was opened; those without a time, or without
    the name they add, remove or set, change nothing.  An issue's rows meet in one task, which reads them
    in order and holds none of them."""
    ship_package(issue_listings.sparkSession)
    action = F.col("event")
    detail = (
        F.when(action.isin(*LABEL_ACTIONS), F.col("label"))
        .when(action.isin(*ASSIGNEE_ACTIONS), F.col("assignee"))
        .when(action.isin(*MILESTONE_ACTIONS), F.col("milestone"))
    )
    events = timeline.where(action.isin(*AUDIT_ACTIONS) & F.col("created_at").isNotNull()).select(
        *KEY, F.unix_micros("created_at").alias("at"), action.alias("action"), detail.alias("detail"), "event_pos", "event_id"
    )
    opened = latest_doc_issues(issue_listings, ["created_at"]).where("created_at is not null")
    opened = opened.select(*KEY, F.unix_micros("created_at").alias("at"))
    ordered = (
        opened.unionByName(events, allowMissingColumns=True)
        .repartition(*KEY)
        .sortWithinPartitions(*KEY, F.col("action").isNotNull(), "at", "event_pos", "event_id")
        .select(*KEY, "at", "action", "detail")
    )

    def periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = replay(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while some := list(islice(found, 4096)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), PERIODS)], schema=PERIODS)

    schema = "org string, repo string, number long, valid_from long, valid_to long, state string, labels array<string>, assignees array<string>, milestone string"
    return ordered.mapInArrow(periods, schema).withColumns({name: F.timestamp_micros(name) for name in ("valid_from", "valid_to")})


# Reference SQL (DuckDB): at each moment of an issue, a name counts when its last event up to then adds it.
_DOC_ISSUES = render.latest_rows_sql(where=f"list_contains({render.DOC_LABELS_SQL}, query_label)")

ISSUE_HISTORY_SQL = f"""
WITH issues AS (SELECT org, repo, number, created_at FROM {_DOC_ISSUES}),
events AS (
  SELECT e.org, e.repo, e.number, greatest(e.created_at, i.created_at) AS moment, (e.created_at, event_pos, event_id) AS place, event,
         CASE WHEN event IN ('labeled', 'unlabeled') THEN 'label' WHEN event IN ('assigned', 'unassigned') THEN 'assignee'
              WHEN event IN ('milestoned', 'demilestoned') THEN 'milestone' ELSE 'state' END AS kind,
         CASE WHEN event IN ('labeled', 'unlabeled') THEN label WHEN event IN ('assigned', 'unassigned') THEN assignee
              WHEN event = 'milestoned' THEN milestone ELSE event END AS detail
  FROM ({KEPT_EVENTS_SQL}) e JOIN issues i ON i.org = e.org AND i.repo = e.repo AND i.number = e.number
  WHERE e.created_at IS NOT NULL
    AND event IN ('labeled', 'unlabeled', 'assigned', 'unassigned', 'milestoned', 'demilestoned', 'reopened', 'closed')),
moments AS (SELECT org, repo, number, created_at AS moment FROM issues UNION SELECT org, repo, number, moment FROM events),
latest AS (
  SELECT m.org, m.repo, m.number, m.moment, kind, CASE WHEN kind IN ('label', 'assignee') THEN detail END AS name,
         arg_max(event, place) AS event, arg_max(detail, place) AS detail
  FROM moments m LEFT JOIN events e ON e.org = m.org AND e.repo = m.repo AND e.number = m.number AND e.moment <= m.moment AND detail IS NOT NULL
  GROUP BY ALL),
states AS (
  SELECT org, repo, number, moment,
         CASE WHEN max(event) FILTER (WHERE kind = 'state') = 'closed' THEN 'closed' ELSE 'open' END AS state,
         coalesce(list(name ORDER BY name) FILTER (WHERE event = 'labeled'), []) AS labels,
         coalesce(list(name ORDER BY name) FILTER (WHERE event = 'assigned'), []) AS assignees,
         max(detail) FILTER (WHERE event = 'milestoned') AS milestone
  FROM latest GROUP BY ALL),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY org, repo, number ORDER BY moment)
  QUALIFY lag(moment) OVER w IS NULL OR (state, labels, assignees, coalesce(milestone, chr(0))) <>
          lag((state, labels, assignees, coalesce(milestone, chr(0)))) OVER w)
SELECT org, repo, number, moment AS valid_from, lead(moment) OVER (PARTITION BY org, repo, number ORDER BY moment) AS valid_to,
       state, labels, assignees, milestone
FROM changes
"""
