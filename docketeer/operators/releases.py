"""Release notes: the documentation issues delivered in each milestone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import render
from ..functions.text import WHITE_SPACE
from ..sources.listings import KEY
from ..sources.timeline import KEPT_EVENTS_SQL
from .activity import current_milestones, latest_doc_issues
from .issues import issue_type

# Columns of the notes by issue type, with the heading each type gets.
SECTIONS = {
    "stories": ("UserStoryIssue", "User stories"),
    "features": ("FeatureIssue", "Features"),
    "functionalities": ("FunctionalityIssue", "Functionalities"),
    "others": ("Issue", "Other issues"),
}


def link_text(text: Column) -> Column:
    """Text for a Markdown heading or link: on one line, with every character escaped that could start
    or end markup."""
    return F.regexp_replace(F.regexp_replace(text, r"[\r\n]+", " "), r"([\\`*_\[\]<>&!#|~$])", r"\\$1")


def link_target(url: Column) -> Column:
    """A url without the characters that would end a Markdown link's target."""
    for character in " ()<>\\\r\n\t":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def release_notes(issue_listings: DataFrame, timeline: DataFrame, issue_comments: DataFrame) -> DataFrame:
    """Per repository and milestone, its closed documentation issues by type, when the last one was
    closed, who opened, closed or commented on them, and Markdown notes that link to each.

    An issue belongs to the milestone it is in now.  Titles that are missing or blank are replaced by
    ``org/repo#number``."""
    latest = latest_doc_issues(issue_listings, ["state", "title", "html_url", "labels", "closed_at", "user", "closed_by"])
    delivered = latest.where("state = 'closed'").join(current_milestones(timeline), KEY)
    group = ["org", "repo", "milestone"]

    blank = F.coalesce(F.btrim("title", F.lit(WHITE_SPACE)) == "", F.lit(True))
    title = F.when(blank, render.issue_id(F.col("org"), F.col("repo"), F.col("number"))).otherwise(F.col("title"))
    line = F.concat(F.lit("- ["), link_text(title), F.lit("]("), link_target(F.coalesce("html_url", F.lit(""))), F.lit(")"))
    kind = issue_type(F.transform("labels", lambda label: label["name"]))
    entries = delivered.select(*group, "closed_at", kind.alias("kind"), F.struct("number", line.alias("line")).alias("entry"))
    notes = entries.groupBy(*group).agg(
        *[F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("entry")))).alias(name) for name, (k, _) in SECTIONS.items()],
        F.max("closed_at").alias("last_closed_at"),
    )

    people = delivered.select(*group, F.explode(F.array("user.login", "closed_by.login")).alias("login"))
    authors = issue_comments.select(*KEY, F.col("user.login").alias("login")).distinct()
    people = people.unionByName(delivered.select(*group, *[c for c in KEY if c not in group]).join(authors, KEY).select(*group, "login"))
    people = people.where("login != ''").distinct().groupBy(*group).agg(F.sort_array(F.collect_list("login")).alias("contributors"))

    lines = lambda name: F.array_join(F.transform(name, lambda entry: entry["line"]), "\n")
    sections = [F.when(F.size(name) > 0, F.concat(F.lit(f"## {heading}\n\n"), lines(name))) for name, (_, heading) in SECTIONS.items()]
    page = F.concat(F.concat_ws("\n\n", F.concat(F.lit("# "), link_text(F.col("milestone"))), *sections), F.lit("\n"))
    return notes.join(people, group, "left").select(
        *group,
        *[F.transform(name, lambda entry: entry["number"]).alias(name) for name in SECTIONS],
        "last_closed_at",
        F.coalesce("contributors", F.array().cast("array<string>")).alias("contributors"),
        page.alias("notes"),
    )


# Reference SQL (DuckDB) for every column but the notes themselves.
_DOC_ISSUES = render.latest_rows_sql(where=f"list_contains({render.DOC_LABELS_SQL}, query_label)")

DELIVERED_ISSUES_SQL = f"""
WITH milestones AS (
  SELECT org, repo, number, arg_max(event, (event_pos, event_id)) AS event, arg_max(milestone, (event_pos, event_id)) AS milestone
  FROM ({KEPT_EVENTS_SQL}) WHERE event IN ('milestoned', 'demilestoned') AND milestone IS NOT NULL GROUP BY ALL),
delivered AS (
  SELECT l.*, m.milestone, list_transform(l.labels, lambda x: x.name) AS n
  FROM {_DOC_ISSUES} l JOIN milestones m ON m.org = l.org AND m.repo = l.repo AND m.number = l.number
  WHERE l.state = 'closed' AND m.event = 'milestoned'),
typed AS (
  SELECT *, CASE WHEN list_contains(n, 'DocumentedUserStory') THEN 1 WHEN list_contains(n, 'DocumentedFeature') THEN 2
                 WHEN list_contains(n, 'DocumentedFunctionality') THEN 3 ELSE 4 END AS kind FROM delivered),
people AS (
  SELECT org, repo, milestone, "user".login AS login FROM delivered
  UNION SELECT org, repo, milestone, closed_by.login FROM delivered
  UNION SELECT d.org, d.repo, d.milestone, c."user".login FROM delivered d
        JOIN issue_comments c ON c.org = d.org AND c.repo = d.repo AND c.number = d.number)
SELECT t.org, t.repo, t.milestone,
       coalesce(list(number ORDER BY number) FILTER (WHERE kind = 1), []) AS stories,
       coalesce(list(number ORDER BY number) FILTER (WHERE kind = 2), []) AS features,
       coalesce(list(number ORDER BY number) FILTER (WHERE kind = 3), []) AS functionalities,
       coalesce(list(number ORDER BY number) FILTER (WHERE kind = 4), []) AS others,
       max(closed_at) AS last_closed_at,
       coalesce((SELECT list(login ORDER BY login) FROM people p
                 WHERE p.org = t.org AND p.repo = t.repo AND p.milestone = t.milestone AND login <> ''), []) AS contributors
FROM typed t GROUP BY t.org, t.repo, t.milestone
"""
