"""Selecting, classifying and deduplicating documentation issues from the label feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import render
from ..sources.config import OK_ENTRIES_SQL
from ..sources.listings import KEY, label_names, per_listing
from .joins import broadcast_if_small

# The three documentation labels, in feed order; names compare exactly.
USER_STORY = "DocumentedUserStory"
FEATURE = "DocumentedFeature"
FUNCTIONALITY = "DocumentedFunctionality"
DOC_LABELS = (USER_STORY, FEATURE, FUNCTIONALITY)

# Issue types by label precedence.
TYPE_BY_LABEL = (
    (USER_STORY, "UserStoryIssue"),
    (FEATURE, "FeatureIssue"),
    (FUNCTIONALITY, "FunctionalityIssue"),
)
PLAIN_TYPE = "Issue"
ISSUE_TYPES = ("UserStoryIssue", "FeatureIssue", "FunctionalityIssue", "Issue")


def doc_labels_array() -> Column:
    """The documentation labels as an array literal."""
    return F.array(*[F.lit(x) for x in DOC_LABELS])


def is_doc_feed(query_label: Column) -> Column:
    """Whether a query label is one of the documentation labels."""
    return query_label.isin(*DOC_LABELS)


def issue_type(names: Column) -> Column:
    """Type by documentation-label precedence over a label-name array."""
    expr = F.lit(PLAIN_TYPE)
    for label, kind in reversed(TYPE_BY_LABEL):
        expr = F.when(F.coalesce(F.array_contains(names, label), F.lit(False)), kind).otherwise(expr)
    return expr


def doc_label_filter(issue_listings: DataFrame) -> DataFrame:
    """Listing rows carrying at least one documentation label, in any state."""
    names = label_names(F.col("labels"))
    return issue_listings.where(F.exists(names, lambda n: F.coalesce(n.isin(*DOC_LABELS), F.lit(False)))).select(
        "listing_id", *KEY
    )


def classify_issue_type(issue_listings: DataFrame) -> DataFrame:
    """One row per distinct listing_id with its issue type."""
    return per_listing(issue_listings, issue_type(label_names(F.col("labels"))).alias("type"))


def label_position(query_label: Column) -> Column:
    """0, 1 or 2 for the documentation labels in feed order, else null."""
    expr = F.lit(None).cast("int")
    for pos, label in reversed(list(enumerate(DOC_LABELS))):
        expr = F.when(query_label == label, F.lit(pos)).otherwise(expr)
    return expr


def label_feed_union(issue_listings: DataFrame) -> DataFrame:
    """Each issue once per documentation-label feed that returned it."""
    return (
        issue_listings.where(is_doc_feed(F.col("query_label")))
        .groupBy(*KEY, "query_label")
        .agg(F.min("listing_id").alias("first_listing_id"))
        .select(*KEY, "query_label", label_position(F.col("query_label")).alias("label_pos"), "first_listing_id")
    )


def dedup_issues(issue_listings: DataFrame) -> DataFrame:
    """One row per issue key of the documentation feeds; repeats across labels flagged."""
    return (
        issue_listings.where(is_doc_feed(F.col("query_label")))
        .groupBy(*KEY)
        .agg(
            F.min("listing_id").alias("first_listing_id"),
            F.count_distinct("listing_id").alias("row_count"),
            F.count_distinct("query_label").alias("label_count"),
        )
        .withColumn("multiple_labels", F.col("label_count") > 1)
    )


def latest_order() -> Column:
    """Ordering key: latest fetched_at first, ties to the smallest listing_id."""
    return F.struct(F.col("fetched_at"), (-F.col("listing_id")).alias("neg_listing_id"))


def latest_rows(listings: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per issue key: its listing row with the latest fetched_at, ties to the
    smallest listing_id.  A grouped max_by, so partial aggregation runs before the shuffle.

    ``extra`` adds per-key aggregates computed in the same pass.
    """
    cols = [c for c in listings.columns if c not in KEY]
    aggs = [F.max_by(F.struct(*cols), latest_order()).alias("row")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    grouped = listings.groupBy(*KEY).agg(*aggs)
    return grouped.select(*KEY, "row.*", *(extra or {}).keys())


def scope_issues(issue_listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Listing rows of the configured repositories (exact names); duplicates in the
    configuration never duplicate rows.  ``entries`` is one configuration's entry list."""
    repos = entries.select("org", "repo").distinct()
    return issue_listings.join(broadcast_if_small(repos), ["org", "repo"], "left_semi")


def issue_keys(issue_listings: DataFrame) -> DataFrame:
    """Per listing, 'org/repo', 'org/repo#number' and the split of 'org/repo'."""
    repository = render.repository_id(F.col("org"), F.col("repo"))
    split_org, split_repo = render.split_repository_id(repository)
    return per_listing(
        issue_listings,
        repository.alias("repository_id"),
        render.issue_id(F.col("org"), F.col("repo"), F.col("number")).alias("issue_id"),
        F.coalesce(split_org, F.lit("")).alias("split_org"),
        F.coalesce(split_repo, F.lit("")).alias("split_repo"),
    )


def iso_timestamps(issue_listings: DataFrame) -> DataFrame:
    """Per listing, creation, update and close times as ISO-8601 UTC text ('' when null)."""
    return per_listing(
        issue_listings,
        render.iso_utc_or_empty(F.col("created_at")).alias("created"),
        render.iso_utc_or_empty(F.col("updated_at")).alias("updated"),
        render.iso_utc_or_empty(F.col("closed_at")).alias("closed"),
    )


def safe_names(issue_listings: DataFrame) -> DataFrame:
    """Per listing with a title, its file-system-safe name."""
    rows = issue_listings.where(F.col("title").isNotNull())
    return per_listing(rows, render.safe_name(F.col("title")).alias("safe_name"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def rejection_reason(org: Column, repo: Column, title: Column, number: Column) -> Column:
    """Why an issue cannot be exported, or null when it can."""
    return (
        F.when(_blank(org) | _blank(repo), "missing_repository")
        .when(_blank(title), "missing_title")
        .when(number.isNull() | (number <= 0), "bad_number")
    )


# -- reference SQL (DuckDB, landing tables as views) -------------------------------------

_NAMES_SQL = "list_transform(labels, lambda l: l.name)"

DOC_LABEL_ROWS_SQL = f"""
SELECT listing_id, org, repo, number
FROM issue_listings
WHERE list_has_any({_NAMES_SQL}, {render.DOC_LABELS_SQL})
"""

ISSUE_TYPE_SQL = f"""
SELECT listing_id,
       CASE WHEN list_contains(n, 'DocumentedUserStory') THEN 'UserStoryIssue'
            WHEN list_contains(n, 'DocumentedFeature') THEN 'FeatureIssue'
            WHEN list_contains(n, 'DocumentedFunctionality') THEN 'FunctionalityIssue'
            ELSE 'Issue' END AS type
FROM (SELECT DISTINCT listing_id, {_NAMES_SQL} AS n FROM issue_listings)
"""

LABEL_FEEDS_SQL = f"""
SELECT org, repo, number, query_label,
       CAST(list_position({render.DOC_LABELS_SQL}, query_label) - 1 AS INTEGER) AS label_pos,
       min(listing_id) AS first_listing_id
FROM issue_listings
WHERE list_contains({render.DOC_LABELS_SQL}, query_label)
GROUP BY org, repo, number, query_label
"""

DEDUPLICATED_ISSUES_SQL = f"""
SELECT org, repo, number,
       min(listing_id) AS first_listing_id,
       count(DISTINCT listing_id) AS row_count,
       count(DISTINCT query_label) AS label_count,
       count(DISTINCT query_label) > 1 AS multiple_labels
FROM issue_listings
WHERE list_contains({render.DOC_LABELS_SQL}, query_label)
GROUP BY org, repo, number
"""

ISSUE_KEYS_SQL = """
SELECT listing_id, rid AS repository_id, rid || '#' || CAST(number AS VARCHAR) AS issue_id,
       CASE WHEN len(string_split(rid, '/')) = 2 THEN string_split(rid, '/')[1] ELSE '' END AS split_org,
       CASE WHEN len(string_split(rid, '/')) = 2 THEN string_split(rid, '/')[2] ELSE '' END AS split_repo
FROM (SELECT DISTINCT listing_id, org || '/' || repo AS rid, number FROM issue_listings)
"""

ISO_TIMESTAMPS_SQL = f"""
SELECT listing_id,
       {render.iso_utc_or_empty_sql('created_at')} AS created,
       {render.iso_utc_or_empty_sql('updated_at')} AS updated,
       {render.iso_utc_or_empty_sql('closed_at')} AS closed
FROM (SELECT DISTINCT listing_id, created_at, updated_at, closed_at FROM issue_listings)
"""

SAFE_NAMES_SQL = """
SELECT listing_id,
       regexp_replace(
         regexp_replace(regexp_replace(title, '[<>:"/|?*#{}()`]', '', 'g'), '[.]{2,}', '.', 'g'),
         ' +', '_', 'g') AS safe_name
FROM (SELECT DISTINCT listing_id, title FROM issue_listings WHERE title IS NOT NULL)
"""


DEFAULT_CONFIG_ID = 1

SCOPED_LISTINGS_SQL = f"""
SELECT listing_id, org, repo, number, query_label
FROM issue_listings l
WHERE (l.org, l.repo) IN (SELECT (org, repo) FROM {OK_ENTRIES_SQL} WHERE config_id = {DEFAULT_CONFIG_ID})
"""
