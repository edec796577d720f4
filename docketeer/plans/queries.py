"""Ready-made jobs over a folder of landing tables: each takes (spark, root) and returns a
DataFrame.  Parameters a job needs beyond the tables have defaults here and can be passed
as keywords."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, archive, audit, bodies, contracts, hierarchy, history, issues, projects, quality, releases, repairs, search
from ..functions import render
from ..operators.joins import broadcast_if_small
from ..session import state_root
from ..sinks import pages
from ..sources import board_items, catalog, comments, config, listings, snapshots, timeline
from ..sources.listings import KEY
from ..tables import Tables
from .harvest import Harvest, project_items

DEFAULT_CONFIG_ID = issues.DEFAULT_CONFIG_ID
DEFAULT_AS_OF = activity.DEFAULT_AS_OF
DEFAULT_STALE_DAYS = activity.DEFAULT_STALE_DAYS


def _t(spark: SparkSession, root: str) -> Tables:
    """The landing tables in ``root``."""
    return Tables(spark, root)


def _latest(t: Tables) -> DataFrame:
    """Each issue key's latest listing row, without its body, which would be most of what moves."""
    return issues.latest_rows(t.issue_listings.drop("body"))


# -- scans ------------------------------------------------------------------------------


def parse_scope_config(spark, root, out_dir: str | None = None):
    """Every configuration entry with its status.  With ``out_dir`` the rejected entries and
    unreadable configurations are also written there, to a new folder, as their own output."""
    parsed = config.parse_scope_config(_t(spark, root).scope_configs)
    if out_dir is not None:
        config.rejected_entries(parsed).write.mode("errorifexists").json(out_dir)
    return parsed


def scan_issue_listings(spark, root):
    """Landed listing rows as typed issue rows: label names, author and closer logins."""
    return listings.scan_issue_listings(_t(spark, root).issue_listings)


def scan_repository_boards(spark, root):
    """Boards linked to each repository, from usable board-list responses."""
    return catalog.scan_repository_boards(_t(spark, root).catalog_pages)


def scan_board_items(spark, root):
    """One row per item of every board read that lost no page."""
    return board_items.scan_board_items(_t(spark, root).item_pages)


def scan_comments(spark, root):
    """Distinct comments of issues whose comment pages all landed."""
    t = _t(spark, root)
    return comments.scan_comments(t.issue_comments, t.fetch_errors)


def scan_timeline(spark, root):
    """Distinct timeline events on the pages before each issue's first failed page."""
    t = _t(spark, root)
    return timeline.scan_timeline(t.issue_events, t.fetch_errors)


def triage_responses(spark, root):
    """Every catalog and item response, usable or not, with the reason it failed."""
    t = _t(spark, root)
    return catalog.triage_responses(t.catalog_pages, t.item_pages)


def board_field_options(spark, root):
    """Per board, the option names of each single-select field."""
    return catalog.board_field_options(_t(spark, root).catalog_pages)


def read_export_snapshots(spark, root):
    """Earlier export documents of either shape, one row per exported issue."""
    return snapshots.read_export_snapshots(_t(spark, root).export_snapshots)


# -- issue selection --------------------------------------------------------------------


def doc_label_filter(spark, root):
    """Listing rows that carry a documentation label, in any state."""
    return issues.doc_label_filter(_t(spark, root).issue_listings)


def classify_issue_type(spark, root):
    """Issue type of each listing row by documentation-label precedence."""
    return issues.classify_issue_type(_t(spark, root).issue_listings)


def label_feed_union(spark, root):
    """Each issue once per documentation-label feed that returned it."""
    return issues.label_feed_union(_t(spark, root).issue_listings)


def dedup_issues(spark, root):
    """One row per issue key of the label feeds, repeats across labels flagged."""
    return issues.dedup_issues(_t(spark, root).issue_listings)


def issue_keys(spark, root):
    """Repository and issue identifiers, and repository identifiers split back."""
    return issues.issue_keys(_t(spark, root).issue_listings)


def iso_timestamps(spark, root):
    """Creation, update and close times as ISO-8601 UTC text."""
    return issues.iso_timestamps(_t(spark, root).issue_listings)


def safe_names(spark, root):
    """A file-system-safe name for each issue title."""
    return issues.safe_names(_t(spark, root).issue_listings)


def scope_issues(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """Listing rows of the repositories one configuration names."""
    h = Harvest(_t(spark, root), config_id)
    return h.scoped_listings().select("listing_id", *KEY, "query_label")


# -- bodies -----------------------------------------------------------------------------


def body_sections(spark, root, heading: str = bodies.DESCRIPTION):
    """Per body, the text under the first level-two heading named ``heading``."""
    return bodies.body_sections(_t(spark, root).issue_listings, heading)


def body_subsections(spark, root, heading: str = bodies.BUSINESS_VALUE):
    """Per body, the text under the first level-three heading named ``heading``."""
    return bodies.body_subsections(_t(spark, root).issue_listings, heading)


def body_narratives(spark, root, heading: str = bodies.DESCRIPTION):
    """Per body, the section text before its first level-three heading."""
    return bodies.body_narratives(_t(spark, root).issue_listings, heading)


def body_bullets(spark, root, heading: str = bodies.PRECONDITIONS):
    """One row per dash list item of the section named ``heading``."""
    return bodies.body_bullets(_t(spark, root).issue_listings, heading)


def acceptance_criteria_rows(spark, root):
    """One row per acceptance-criteria table row of each body."""
    return bodies.acceptance_criteria_rows(_t(spark, root).issue_listings)


def structure_bodies(spark, root):
    """Description, business value, preconditions and acceptance criteria of every body."""
    return bodies.structure_bodies(_t(spark, root).issue_listings)


def body_completeness(spark, root):
    """Per issue, which of the four documented body parts are present."""
    return bodies.body_completeness(_t(spark, root).issue_listings)


def criteria_history(spark, root):
    """Acceptance criteria added, removed or changed between successive issue versions."""
    return bodies.criteria_history(_t(spark, root).issue_listings)


def body_heading_inventory(spark, root):
    """Per repository, the headings its documentation issues use, with counts and shares."""
    return activity.body_heading_inventory(_t(spark, root).issue_listings)


def criteria_id_conflicts(spark, root):
    """Acceptance-criterion ids used more than once in one issue body."""
    return bodies.criteria_id_conflicts(_t(spark, root).issue_listings)


def criteria_state_summary(spark, root):
    """Acceptance criteria per repository and state."""
    return bodies.criteria_state_summary(_t(spark, root).issue_listings)


def project_export_items(spark, root):
    """Every issue's latest row projected onto the ten-field export item."""
    latest = issues.latest_rows(_t(spark, root).issue_listings).withColumn("labels", listings.label_names(F.col("labels")))
    items = project_items(latest)
    return items.select(
        "id", "title", "state", "tags", "url", F.struct("created", "updated").alias("timestamps"),
        "description", "business_value", "preconditions", "acceptance_criteria",
    )


# -- boards -----------------------------------------------------------------------------


def board_title_filter(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """The boards each configured repository keeps under its title filter."""
    return Harvest(_t(spark, root), config_id).kept_boards()


def resolve_board_status(spark, root):
    """Status, priority, size and MoSCoW of each board item."""
    t = _t(spark, root)
    return projects.resolve_board_status(
        board_items.scan_board_items(t.item_pages), catalog.board_field_options(t.catalog_pages)
    )


def statuses_per_issue(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """All board statuses of each issue under a configuration, in visit order."""
    return Harvest(_t(spark, root), config_id).statuses()


def attach_board_statuses(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """Every scoped issue with its board statuses and linked-to-project flag."""
    h = Harvest(_t(spark, root), config_id)
    keys = h.scoped_listings().select(*KEY).distinct()
    return projects.attach_board_statuses(keys, h.statuses())


def board_status_distribution(spark, root):
    """Items per board and status on each board's newest complete read."""
    t = _t(spark, root)
    items = board_items.scan_board_items(t.item_pages, newest=True)
    resolved = projects.resolve_board_status(items, catalog.board_field_options(t.catalog_pages))
    return resolved.groupBy("project_id", "status").agg(
        F.count("*").alias("items"), F.count_distinct(*KEY).alias("distinct_issues")
    )


def board_status_changes(spark, root):
    """Issues whose board status moved, arrived or left between successive reads."""
    t = _t(spark, root)
    resolved = projects.resolve_board_status(board_items.scan_board_items(t.item_pages), catalog.board_field_options(t.catalog_pages))
    return projects.board_status_changes(resolved, board_items.whole_reads(t.item_pages))


def board_item_coverage(spark, root):
    """Per board, how many items point to harvested documentation issues."""
    t = _t(spark, root)
    items = board_items.scan_board_items(t.item_pages, newest=True)
    return quality.board_item_coverage(items, t.issue_listings)


def orphan_board_items(spark, root):
    """Board items that point to no landed issue, with the reason."""
    t = _t(spark, root)
    return quality.orphan_board_items(board_items.scan_board_items(t.item_pages), t.issue_listings)


# -- audit ------------------------------------------------------------------------------


def _timeline(t: Tables) -> DataFrame:
    return timeline.scan_timeline(t.issue_events, t.fetch_errors)


def normalize_audit_events(spark, root):
    """Timeline events reduced to audit actions with only their fitting detail."""
    return audit.normalize_audit_events(_timeline(_t(spark, root)))


def audit_trails(spark, root):
    """Each issue's audit actions as one list in timeline order."""
    t = _t(spark, root)
    return audit.audit_trails(audit.normalize_audit_events(timeline.event_rows(t.issue_events, t.fetch_errors)))


def last_comments(spark, root):
    """Time and author of each issue's last comment by list position."""
    t = _t(spark, root)
    return audit.last_comments(_latest(t), comments.comment_rows(t.issue_comments, t.fetch_errors))


def enrich_audit(spark, root):
    """Creator, closer, comment count, last comment and audit events per issue."""
    t = _t(spark, root)
    latest = _latest(t)
    last = audit.last_comments(latest, comments.comment_rows(t.issue_comments, t.fetch_errors))
    trails = audit.audit_trails(audit.normalize_audit_events(timeline.event_rows(t.issue_events, t.fetch_errors)))
    return audit.enrich_audit(latest, last, trails)


def audit_record(spark, root):
    """The sparse audit record of each issue as JSON text."""
    return audit.audit_record(enrich_audit(spark, root))


# -- harvest run ------------------------------------------------------------------------


def consolidate_issues(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """One consolidated record per in-scope documentation issue of a configuration."""
    h = Harvest(_t(spark, root), config_id)
    return h.consolidate_issues()


def split_valid_issues(spark, root, config_id: int = DEFAULT_CONFIG_ID, out_dir: str | None = None):
    """Validity of each consolidated issue; with ``out_dir`` the rejected issues and their
    reasons are also written there, to a new folder."""
    h = Harvest(_t(spark, root), config_id)
    if out_dir is not None:
        h.rejected().write.mode("errorifexists").json(out_dir)
    return h.split_valid_issues()


def collect_doc_items(spark, root, config_id: int = DEFAULT_CONFIG_ID, out_dir: str | None = None):
    """The exported items of one configuration.  With ``out_dir`` the whole run is carried
    out (``plans.run.run_harvest``): configuration check, items and snapshot documents,
    rejected issues and verdict, in a new run folder that becomes the current output."""
    if out_dir is not None:
        from .run import run_harvest

        verdict, run_dir = run_harvest(spark, root, out_dir, config_id)
        if run_dir is None:
            h = Harvest(_t(spark, root), config_id)
            unresolved = quality.missing_repositories(h.parsed, h.t.catalog_pages).limit(20).collect()
            names = ", ".join(f"{r['org']}/{r['repo']} ({r['reason']})" for r in unresolved)
            raise ValueError(f"configuration {config_id} was not harvested: " + (names or "it is not a readable list of repositories"))
        if not verdict["succeeded"]:
            warnings.warn(f"the run in {run_dir} did not succeed: {verdict.asDict()}", stacklevel=2)
    return Harvest(_t(spark, root), config_id).items()


def render_documentation_pages(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """Every exported issue of one configuration as a readable Markdown page, with its path."""
    return pages.documentation_pages(Harvest(_t(spark, root), config_id).items())


def run_verdict(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """Whether the run of a configuration succeeds, with its counts."""
    return Harvest(_t(spark, root), config_id).verdict()


def collection_counts(spark, root, config_id: int = DEFAULT_CONFIG_ID):
    """Listing rows, issues and kept boards per configured repository and in total."""
    h = Harvest(_t(spark, root), config_id)
    repos = h.entries.select("org", "repo").distinct()
    rows = h.scoped_doc_listings()
    per_repo = rows.groupBy("org", "repo").agg(
        F.count_distinct("listing_id").alias("rows_fetched"), F.count_distinct("number").alias("issues")
    )
    boards = h.kept_boards().groupBy("org", "repo").agg(F.count_distinct("project_id").alias("boards"))
    table = repos.join(per_repo, ["org", "repo"], "left").join(boards, ["org", "repo"], "left").select(
        "org",
        "repo",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_fetched", "issues", "boards")],
    )
    one = F.lit(1).alias("k")
    sums = table.agg(
        one,
        F.coalesce(F.sum("rows_fetched"), F.lit(0)).cast("bigint").alias("rows_fetched"),
        F.coalesce(F.sum("boards"), F.lit(0)).cast("bigint").alias("boards"),
    )
    keys = rows.select(*KEY).distinct().agg(one, F.count("*").alias("issues"))
    total = sums.join(keys, "k").select(
        F.lit(None).cast("string").alias("org"), F.lit(None).cast("string").alias("repo"),
        "rows_fetched", "issues", "boards",
    )
    return table.unionByName(total)


COLLECTION_COUNTS_SQL = f"""
WITH repos AS (SELECT DISTINCT org, repo FROM {config.OK_ENTRIES_SQL} WHERE config_id = {DEFAULT_CONFIG_ID}),
rows AS (SELECT listing_id, org, repo, number FROM ({issues.SCOPED_LISTINGS_SQL})
         WHERE list_contains({render.DOC_LABELS_SQL}, query_label)),
per AS (SELECT org, repo, count(DISTINCT listing_id) AS rows_fetched, count(DISTINCT number) AS issues
        FROM rows GROUP BY org, repo),
boards AS (SELECT org, repo, count(DISTINCT project_id) AS boards FROM ({projects.KEPT_BOARDS_SQL}) GROUP BY org, repo),
t AS (SELECT r.org, r.repo, coalesce(p.rows_fetched, 0) AS rows_fetched, coalesce(p.issues, 0) AS issues,
             coalesce(b.boards, 0) AS boards
      FROM repos r LEFT JOIN per p ON p.org = r.org AND p.repo = r.repo
      LEFT JOIN boards b ON b.org = r.org AND b.repo = r.repo)
SELECT * FROM t
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(rows_fetched), 0) AS BIGINT),
       (SELECT count(*) FROM (SELECT DISTINCT org, repo, number FROM rows)),
       CAST(coalesce(sum(boards), 0) AS BIGINT)
FROM t
"""


def missing_repositories(spark, root):
    """Configured repositories that cannot be resolved, with the reason."""
    t = _t(spark, root)
    return quality.missing_repositories(config.parse_scope_config(t.scope_configs), t.catalog_pages)


def config_scope_report(spark, root):
    """Per configuration, usable, rejected, duplicated and unresolvable entries."""
    t = _t(spark, root)
    parsed = config.parse_scope_config(t.scope_configs)
    return quality.config_scope_report(t.scope_configs, parsed, quality.missing_repositories(parsed, t.catalog_pages))


def failed_fetch_summary(spark, root):
    """Failed page requests per kind, repository and status."""
    t = _t(spark, root)
    return quality.failed_fetch_summary(t.fetch_errors, t.item_pages, t.catalog_pages)


def duplicate_row_report(spark, root):
    """Rows, distinct ids and repeated ids of the landing tables."""
    t = _t(spark, root)
    return quality.duplicate_row_report(
        t.issue_listings.select("listing_id"), t.issue_comments.select("comment_id"), t.issue_events.select("event_id")
    )


def comment_count_mismatch(spark, root):
    """Issues whose reported comment count differs from the landed comments."""
    t = _t(spark, root)
    return quality.comment_count_mismatch(_latest(t), t.issue_comments)


def check_issue_snapshots(spark, root):
    """Rules each keyed export document fails."""
    return contracts.check_issue_snapshots(_t(spark, root).export_snapshots)


def validate_items_contract(spark, root):
    """Every violation of the published items contract by items documents."""
    return contracts.validate_items_contract(_t(spark, root).export_snapshots)


def merge_export_archive(spark, root, generator: str | None = None, out_dir: str | None = None):
    """The newest known record of every issue in the earlier export documents.  Refused documents and
    entries are written with their reasons to ``out_dir`` (default: a new folder of the session's)."""
    folder = out_dir or f"{state_root(spark)}/merge_export_archive/{uuid.uuid4().hex}"
    return archive.merge_archive(_t(spark, root).export_snapshots, folder, generator)


def snapshot_drift(spark, root, snapshot_id: int | None = None):
    """Issues added, removed or changed since an earlier export document (default: the oldest)."""
    t = _t(spark, root)
    old = snapshots.read_export_snapshots(t.export_snapshots)
    if snapshot_id is None:
        first = t.export_snapshots.agg(F.min("snapshot_id")).first()[0]
        snapshot_id = first if first is not None else -1
    return activity_drift(old.where(F.col("snapshot_id") == snapshot_id), _latest(t))


def activity_drift(old: DataFrame, latest: DataFrame) -> DataFrame:
    """Issues added, removed or changed between an earlier document and the harvest."""
    from ..functions import render

    repos = old.select("repository_id").where(F.col("repository_id").isNotNull()).distinct()
    new = latest.select(
        render.repository_id(F.col("org"), F.col("repo")).alias("repository_id"),
        render.issue_id(F.col("org"), F.col("repo"), F.col("number")).alias("issue_id"),
        F.col("title").alias("new_title"),
        F.col("state").alias("new_state"),
    ).join(broadcast_if_small(repos), "repository_id", "left_semi").drop("repository_id")
    o = old.groupBy("issue_id").agg(
        F.min_by(F.struct(F.col("title").alias("old_title"), F.col("state").alias("old_state")), F.coalesce("item_pos", F.lit(0))).alias("o")
    ).select("issue_id", "o.*")
    j = o.withColumn("_old", F.lit(True)).join(new.withColumn("_new", F.lit(True)), "issue_id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(
            ~F.col("old_title").eqNullSafe(F.col("new_title")) | ~F.col("old_state").eqNullSafe(F.col("new_state")),
            "changed",
        )
    )
    return j.select("issue_id", change.alias("change"), "old_state", "new_state", "old_title", "new_title").where(
        F.col("change").isNotNull()
    )


SNAPSHOT_DRIFT_SQL = f"""
WITH old_rows AS (SELECT * FROM ({snapshots.EXPORTED_ISSUES_SQL})
                  WHERE snapshot_id = (SELECT min(snapshot_id) FROM export_snapshots)),
old AS (SELECT issue_id, arg_min(title, coalesce(item_pos, 0)) AS old_title,
               arg_min(state, coalesce(item_pos, 0)) AS old_state
        FROM old_rows GROUP BY issue_id),
new AS (SELECT org || '/' || repo || '#' || CAST(number AS VARCHAR) AS issue_id, title AS new_title, state AS new_state
        FROM {render.latest_rows_sql()}
        WHERE org || '/' || repo IN (SELECT repository_id FROM old_rows WHERE repository_id IS NOT NULL))
SELECT * FROM (
  SELECT coalesce(o.issue_id, n.issue_id) AS issue_id,
         CASE WHEN o.issue_id IS NULL THEN 'added' WHEN n.issue_id IS NULL THEN 'removed'
              WHEN o.old_title IS DISTINCT FROM n.new_title OR o.old_state IS DISTINCT FROM n.new_state THEN 'changed'
         END AS change,
         o.old_state, n.new_state, o.old_title, n.new_title
  FROM old o FULL OUTER JOIN new n ON o.issue_id = n.issue_id)
WHERE change IS NOT NULL
"""


def plan_harvest_repairs(spark, root):
    """Everything that must be read again before the harvest is complete, and from which page."""
    t = _t(spark, root)
    return repairs.plan_harvest_repairs(t.fetch_errors, t.catalog_pages, t.item_pages)


# -- reports ----------------------------------------------------------------------------


def doc_coverage_by_repo(spark, root):
    """Documentation issues per repository by type, open state and criteria."""
    return activity.doc_coverage_by_repo(_t(spark, root).issue_listings)


def documentation_hierarchy(spark, root):
    """User stories, features and functionalities linked by the references in their bodies."""
    return hierarchy.documentation_hierarchy(_t(spark, root).issue_listings)


def monthly_backlog(spark, root):
    """Documentation issues opened, closed and standing open per repository and month."""
    return activity.monthly_backlog(_t(spark, root).issue_listings)


def stale_open_issues(spark, root, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_STALE_DAYS):
    """Open documentation issues not updated for ``days`` days before ``as_of``."""
    return activity.stale_open_issues(_t(spark, root).issue_listings, as_of, days)


def issue_cycle_times(spark, root):
    """Creation-to-close hours of documentation issues per repository."""
    return activity.issue_cycle_times(_t(spark, root).issue_listings)


def approx_cycle_time_quantiles(spark, root):
    """Approximate median and 90th percentile cycle time per repository."""
    return activity.approx_cycle_time_quantiles(_t(spark, root).issue_listings)


def reopen_counts(spark, root):
    """Closes and reopens per issue from its timeline."""
    return activity.reopen_counts(_timeline(_t(spark, root)))


def label_churn_monthly(spark, root):
    """Labels added and removed per month and label."""
    return activity.label_churn_monthly(audit.normalize_audit_events(_timeline(_t(spark, root))))


def assignee_workload(spark, root):
    """Open documentation issues per current assignee, replayed from the timeline."""
    t = _t(spark, root)
    return activity.assignee_workload(_timeline(t), _latest(t))


def milestone_progress(spark, root):
    """Issues currently in each milestone and how many are closed."""
    t = _t(spark, root)
    return activity.milestone_progress(_timeline(t), _latest(t))


def release_notes(spark, root):
    """Documentation issues delivered per repository and milestone, as lists and as Markdown notes."""
    t = _t(spark, root)
    return releases.release_notes(t.issue_listings, _timeline(t), t.issue_comments)


def build_search_index(spark, root, out_dir: str | None = None):
    """The full-text index of all documentation issues, written to ``out_dir`` (default: a new folder of the
    session's) and read from there, as ``operators.search.search_issues`` takes it."""
    folder = out_dir or f"{state_root(spark)}/search_index/{uuid.uuid4().hex}"
    search.write_search_index(search.build_search_index(_t(spark, root).issue_listings), folder)
    return spark.read.parquet(folder)


def replay_issue_history(spark, root):
    """Each documentation issue's state, labels, assignees and milestone over time."""
    t = _t(spark, root)
    return history.replay_issue_history(t.issue_listings, _timeline(t))


def comment_activity_daily(spark, root):
    """Daily comments, commenters and commented issues per repository."""
    return activity.comment_activity_daily(_t(spark, root).issue_comments)


def top_commenters_per_repo(spark, root, k: int = 5):
    """The ``k`` most active commenters of each repository."""
    return activity.top_commenters_per_repo(_t(spark, root).issue_comments, k)


def approx_distinct_commenters(spark, root):
    """Approximate distinct commenters per repository (HyperLogLog++)."""
    return activity.approx_distinct_commenters(_t(spark, root).issue_comments)


def harvest_lag(spark, root):
    """How far each day's harvest lagged behind issue updates, per repository."""
    return activity.harvest_lag(_t(spark, root).issue_listings)


def time_to_first_comment(spark, root):
    """Hours each issue waited for its earliest comment."""
    t = _t(spark, root)
    return activity.time_to_first_comment(t.issue_comments, _latest(t))


def duplicate_titles(spark, root):
    """Issues of one repository whose normalized titles are the same."""
    return activity.duplicate_titles(_t(spark, root).issue_listings)


def label_drift(spark, root):
    """Issues whose replayed documentation labels differ from their listed labels."""
    t = _t(spark, root)
    return activity.label_drift(_timeline(t), _latest(t))


def issue_version_history(spark, root):
    """Each issue's title and state per harvested version, with validity intervals."""
    return activity.issue_version_history(_t(spark, root).issue_listings)


def timeline_order_anomalies(spark, root):
    """Issues whose timeline positions disagree with event times."""
    return activity.timeline_order_anomalies(_t(spark, root).issue_events)


def sample_issues_for_review(spark, root, k: int = 3, seed: int = 7):
    """A seeded per-repository sample of ``k`` documentation issues."""
    return activity.sample_issues_for_review(_t(spark, root).issue_listings, k, seed)
