"""The harvest run of one configuration: scope, consolidate, validate, enrich, export.

``Harvest`` builds lazy plans over the landing tables.  Only two scalars of the single
configuration row (readable, mining flag) are read on the driver, to leave dead branches
out of the plan; no issue data is ever collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import render
from ..operators import audit, bodies, issues, projects, quality
from ..operators.bodies import with_structure
from ..operators.issues import DEFAULT_CONFIG_ID
from ..operators.projects import STATUSES_PER_ISSUE_SQL
from ..sources import catalog, comments, config, timeline
from ..sources.config import OK_ENTRIES_SQL, PARSED_CONFIG_SQL
from ..sources.listings import KEY, label_names
from ..tables import Tables

MULTIPLE_LABELS = "multiple_labels"
MULTIPLE_LABELS_MESSAGE = "issue was returned by more than one documentation label query"

LISTING_FIELDS = [
    "listing_id", "fetched_at", "title", "state", "html_url", "body", "labels",
    "created_at", "updated_at", "closed_at", "user", "closed_by", "comments",
]


class Harvest:
    """Plans of one run configuration over the landing tables of ``tables``."""

    def __init__(self, tables: Tables, config_id: int):
        self.t = tables
        self.spark = tables.spark
        self.config_id = config_id

    @cached_property
    def parsed(self) -> DataFrame:
        return config.parse_scope_config(self.t.scope_configs.where(F.col("config_id") == self.config_id))

    @cached_property
    def entries(self) -> DataFrame:
        return config.configured_entries(self.t.scope_configs, self.config_id)

    @cached_property
    def flags(self) -> tuple[bool, bool]:
        """(readable, mine_projects) of the configuration, read as one small row."""
        row = (
            self.t.scope_configs.where(F.col("config_id") == self.config_id)
            .select(config.readable_config(F.col("repositories_json")).alias("readable"), "mine_projects")
            .first()
        )
        if row is None:
            return False, False
        return bool(row["readable"]), bool(row["readable"] and row["mine_projects"])

    @property
    def readable(self) -> bool:
        return self.flags[0]

    @property
    def mine_projects(self) -> bool:
        return self.flags[1]

    # -- scope ---------------------------------------------------------------------------

    def scoped_listings(self) -> DataFrame:
        """Listing rows of the configured repositories (repeats kept)."""
        return issues.scope_issues(self.t.issue_listings, self.entries)

    def scoped_doc_listings(self) -> DataFrame:
        return self.scoped_listings().where(issues.is_doc_feed(F.col("query_label")))

    # -- boards --------------------------------------------------------------------------

    def kept_boards(self) -> DataFrame:
        return projects.board_title_filter(self.entries, catalog.scan_repository_boards(self.t.catalog_pages))

    def statuses(self) -> DataFrame:
        return projects.board_statuses(
            self.entries,
            catalog.scan_repository_boards(self.t.catalog_pages),
            self.t.item_pages,
            catalog.board_field_options(self.t.catalog_pages),
            self.mine_projects,
        )

    # -- issues --------------------------------------------------------------------------

    def chosen_rows(self, body: bool = True) -> DataFrame:
        """One row per in-scope documentation issue: its latest listing row, the number of
        distinct label feeds that returned it, and its first listing id."""
        rows = self.scoped_doc_listings().select(*KEY, "query_label", *[c for c in LISTING_FIELDS if body or c != "body"])
        extra = {
            "label_count": F.size(F.collect_set("query_label")),
            "first_listing_id": F.min("listing_id"),
        }
        return issues.latest_rows(rows, extra=extra).drop("query_label")

    def consolidated(self, body: bool = True) -> DataFrame:
        """Type, duplicate-label error, board statuses and link flag per in-scope issue, with
        its ``body`` only where asked for."""
        chosen = self.chosen_rows(body)
        names = label_names(F.col("labels"))
        errors = F.when(
            F.col("label_count") > 1, F.create_map(F.lit(MULTIPLE_LABELS), F.lit(MULTIPLE_LABELS_MESSAGE))
        ).otherwise(F.create_map().cast("map<string,string>"))
        base = chosen.select(
            *KEY,
            issues.issue_type(names).alias("type"),
            "title",
            "state",
            names.alias("labels"),
            errors.alias("errors"),
            *[c for c in chosen.columns if c not in KEY + ["title", "state", "labels", "label_count"]],
        )
        if self.mine_projects:
            base = base.join(self.statuses(), KEY, "left").withColumns(
                {
                    "linked_to_project": F.coalesce(F.size("project_statuses") > 0, F.lit(False)),
                    "project_statuses": F.coalesce("project_statuses", F.array().cast(projects.STATUS_LIST)),
                }
            )
        else:
            base = base.select(
                "*",
                F.lit(False).alias("linked_to_project"),
                F.array().cast(projects.STATUS_LIST).alias("project_statuses"),
            )
        return base

    def consolidate_issues(self) -> DataFrame:
        return self.consolidated(body=False).select(
            *KEY, "type", "title", "state", "labels", "linked_to_project", "project_statuses", "errors"
        )

    def split_valid_issues(self) -> DataFrame:
        return quality.split_valid_issues(self.consolidated(body=False))

    def exportable(self) -> DataFrame:
        reason = issues.rejection_reason(F.col("org"), F.col("repo"), F.col("title"), F.col("number"))
        return self.consolidated().where(reason.isNull())

    def rejected(self) -> DataFrame:
        reason = issues.rejection_reason(F.col("org"), F.col("repo"), F.col("title"), F.col("number"))
        return self.consolidated().where(reason.isNotNull()).select(*KEY, "title", reason.alias("reason"))

    def items(self, with_order: bool = False) -> DataFrame:
        """Exported items: the ten documented fields, with '' and [] defaults."""
        return project_items(self.exportable(), with_order=with_order)

    def verdict(self) -> DataFrame:
        return quality.run_verdict(self.config_id, self.consolidated(body=False), self.readable)

    # -- audit ---------------------------------------------------------------------------

    def enriched(self) -> DataFrame:
        """The exported issues with their audit data.  Comments and events are first restricted to the
        configured repositories, a small list, so the issues themselves are built only once."""
        comment_rows = comments.comment_rows(issues.scope_issues(self.t.issue_comments, self.entries), self.t.fetch_errors)
        events = timeline.scan_timeline(issues.scope_issues(self.t.issue_events, self.entries), self.t.fetch_errors)
        trails = audit.audit_trails(audit.normalize_audit_events(events))
        exported = self.exportable()
        keep = tuple(c for c in exported.columns if c not in [*KEY, "user", "closed_by", "comments"])
        return audit.enrich_audit(exported, audit.newest_comments(comment_rows), trails, keep)

    def snapshot_records(self) -> DataFrame:
        """Full issue records of the exported issues, keyed by 'org/repo#number'."""
        return self.enriched().select(
            render.issue_id(F.col("org"), F.col("repo"), F.col("number")).alias("id"),
            "type",
            render.repository_id(F.col("org"), F.col("repo")).alias("repository_id"),
            F.col("number").alias("issue_number"),
            "title",
            "state",
            render.iso_utc_or_empty(F.col("created_at")).alias("created_at"),
            render.iso_utc_or_empty(F.col("updated_at")).alias("updated_at"),
            render.iso_utc(F.col("closed_at")).alias("closed_at"),
            "html_url",
            "body",
            "labels",
            "linked_to_project",
            "project_statuses",
            "created_by",
            "closed_by",
            "comments_count",
            "last_commented_at",
            "last_commented_by",
            "audit_events",
            "errors",
            "first_listing_id",
        )


ITEM_COLUMNS = [
    "id", "title", "state", "tags", "url", "created", "updated",
    "description", "business_value", "preconditions", "acceptance_criteria",
]


def project_items(issue_rows: DataFrame, with_order: bool = False) -> DataFrame:
    """Issue rows (KEY, title, state, labels as names, html_url, body, created_at,
    updated_at) onto the export item fields."""
    structured = with_structure(issue_rows)
    empty = F.array().cast("array<string>")
    cols = [
        render.issue_id(F.col("org"), F.col("repo"), F.col("number")).alias("id"),
        "title",
        "state",
        F.col("labels").alias("tags"),
        F.col("html_url").alias("url"),
        render.iso_utc_or_empty(F.col("created_at")).alias("created"),
        render.iso_utc_or_empty(F.col("updated_at")).alias("updated"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("business_value", empty).alias("business_value"),
        F.coalesce("preconditions", empty).alias("preconditions"),
        F.coalesce("acceptance_criteria", F.array().cast("array<struct<id:string,state:string,version:string,description:string>>")).alias("acceptance_criteria"),
    ]
    if with_order:
        cols.append("first_listing_id")
    return structured.select(*cols)


# -- reference SQL (DuckDB) for the run of the default configuration ----------------------

_CONFIG = f"(SELECT * FROM {OK_ENTRIES_SQL} WHERE config_id = {DEFAULT_CONFIG_ID})"

CHOSEN_ROWS_SQL = f"""
(SELECT l.*, k.label_count, k.first_listing_id
 FROM issue_listings l
 JOIN (SELECT org, repo, number, count(DISTINCT query_label) AS label_count, min(listing_id) AS first_listing_id
       FROM issue_listings
       WHERE (org, repo) IN (SELECT (org, repo) FROM {_CONFIG})
         AND list_contains({render.DOC_LABELS_SQL}, query_label)
       GROUP BY org, repo, number) k ON k.org = l.org AND k.repo = l.repo AND k.number = l.number
 WHERE list_contains({render.DOC_LABELS_SQL}, l.query_label)
 QUALIFY row_number() OVER (PARTITION BY l.org, l.repo, l.number ORDER BY l.fetched_at DESC, l.listing_id) = 1)
"""

CONSOLIDATED_ISSUES_SQL = f"""
SELECT c.org, c.repo, c.number,
       CASE WHEN list_contains(n, 'DocumentedUserStory') THEN 'UserStoryIssue'
            WHEN list_contains(n, 'DocumentedFeature') THEN 'FeatureIssue'
            WHEN list_contains(n, 'DocumentedFunctionality') THEN 'FunctionalityIssue'
            ELSE 'Issue' END AS type,
       c.title, c.state, n AS labels,
       coalesce(len(s.project_statuses), 0) > 0 AS linked_to_project,
       coalesce(s.project_statuses, []) AS project_statuses,
       CASE WHEN c.label_count > 1 THEN MAP {{'{MULTIPLE_LABELS}': '{MULTIPLE_LABELS_MESSAGE}'}}
            ELSE MAP {{}}::MAP(VARCHAR, VARCHAR) END AS errors
FROM (SELECT *, list_transform(labels, lambda x: x.name) AS n FROM {CHOSEN_ROWS_SQL}) c
LEFT JOIN ({STATUSES_PER_ISSUE_SQL}) s ON s.org = c.org AND s.repo = c.repo AND s.number = c.number
"""

def _reason_sql(t: str = "") -> str:
    """DuckDB text of ``issues.rejection_reason`` over columns of table alias ``t``."""
    p = f"{t}." if t else ""
    return (
        f"CASE WHEN coalesce({p}org, '') = '' OR coalesce({p}repo, '') = '' THEN 'missing_repository' "
        f"WHEN coalesce({p}title, '') = '' THEN 'missing_title' "
        f"WHEN {p}number IS NULL OR {p}number <= 0 THEN 'bad_number' END"
    )


_REASON_SQL = _reason_sql()

VALIDITY_SQL = f"""
SELECT org, repo, number, ({_REASON_SQL}) IS NULL AS valid, {_REASON_SQL} AS reason
FROM ({CONSOLIDATED_ISSUES_SQL})
"""

_READABLE_SQL = (
    f"(SELECT count(*) = 1 FROM scope_configs WHERE config_id = {DEFAULT_CONFIG_ID}) AND "
    f"(SELECT count(*) = 0 FROM ({PARSED_CONFIG_SQL}) WHERE config_id = {DEFAULT_CONFIG_ID} AND status = 'bad_config')"
)

VERDICT_SQL = f"""
SELECT CAST({DEFAULT_CONFIG_ID} AS BIGINT) AS config_id,
       CASE WHEN r THEN exported ELSE 0 END AS exported, CASE WHEN r THEN rejected ELSE 0 END AS rejected,
       CASE WHEN r THEN with_errors ELSE 0 END AS with_errors,
       r AND rejected = 0 AND with_errors = 0 AS succeeded
FROM (SELECT {_READABLE_SQL} AS r,
             count(*) FILTER (WHERE v.valid) AS exported, count(*) FILTER (WHERE NOT v.valid) AS rejected,
             count(*) FILTER (WHERE v.valid AND cardinality(c.errors) > 0) AS with_errors
      FROM ({VALIDITY_SQL}) v
      JOIN ({CONSOLIDATED_ISSUES_SQL}) c ON c.org = v.org AND c.repo = v.repo AND c.number = v.number)
"""


def _item_sql(rows: str, with_timestamps_struct: bool) -> str:
    created = render.iso_utc_or_empty_sql("created_at")
    updated = render.iso_utc_or_empty_sql("updated_at")
    times = (
        f"{{'created': {created}, 'updated': {updated}}} AS timestamps"
        if with_timestamps_struct
        else f"{created} AS created, {updated} AS updated"
    )
    return f"""
SELECT org || '/' || repo || '#' || CAST(number AS VARCHAR) AS id, title, state,
       list_transform(labels, lambda x: x.name) AS tags, html_url AS url, {times},
       coalesce(description, '') AS description, coalesce(business_value, []) AS business_value,
       coalesce(preconditions, []) AS preconditions, coalesce(acceptance_criteria, []) AS acceptance_criteria
FROM (SELECT *, {bodies.structure_sql('body')} FROM {rows})
"""


EXPORTED_ITEMS_SQL = _item_sql(
    f"(SELECT * FROM {CHOSEN_ROWS_SQL} WHERE ({_REASON_SQL}) IS NULL)", with_timestamps_struct=False
)

PROJECTED_ITEMS_SQL = _item_sql(render.latest_rows_sql(), with_timestamps_struct=True)

SNAPSHOT_RECORDS_SQL = f"""
SELECT c.org || '/' || c.repo || '#' || CAST(c.number AS VARCHAR) AS id, c.type,
       c.org || '/' || c.repo AS repository_id, c.number AS issue_number, c.title, c.state,
       {render.iso_utc_or_empty_sql('l.created_at')} AS created_at,
       {render.iso_utc_or_empty_sql('l.updated_at')} AS updated_at,
       {render.iso_utc_sql('l.closed_at')} AS closed_at,
       l.html_url, l.body, c.labels, c.linked_to_project, c.project_statuses,
       e.created_by, e.closed_by, e.comments_count, e.last_commented_at, e.last_commented_by,
       coalesce(e.audit_events, []) AS audit_events, c.errors
FROM ({CONSOLIDATED_ISSUES_SQL}) c
JOIN {CHOSEN_ROWS_SQL} l ON l.org = c.org AND l.repo = c.repo AND l.number = c.number
LEFT JOIN ({audit.ENRICHED_AUDIT_SQL}) e ON e.org = c.org AND e.repo = c.repo AND e.number = c.number
WHERE ({_reason_sql('c')}) IS NULL
"""
