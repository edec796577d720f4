"""Reports over the harvest: coverage, staleness, cycle times, churn, workload and comments."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import render
from ..session import ship_package
from ..sources.listings import KEY
from ..sources.timeline import KEPT_EVENTS_SQL
from .audit import NORMALIZED_EVENTS_SQL
from .issues import DOC_LABELS, issue_type, is_doc_feed, latest_rows
from . import bodies
from .bodies import has_criteria

HOUR_SECONDS = 3600.0


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR_SECONDS * 1e6)


def latest_doc_issues(issue_listings: DataFrame, columns: list[str]) -> DataFrame:
    """Latest row per issue key among the documentation feeds."""
    rows = issue_listings.where(is_doc_feed(F.col("query_label")))
    return latest_rows(rows.select(*KEY, "listing_id", "fetched_at", *[c for c in columns if c not in KEY + ["listing_id", "fetched_at"]]))


def doc_coverage_by_repo(issue_listings: DataFrame) -> DataFrame:
    """Documentation issues per repository: by type, open, and with acceptance criteria."""
    latest = latest_doc_issues(issue_listings.withColumn("has_criteria", has_criteria()), ["labels", "state", "has_criteria"])
    kind = issue_type(F.transform("labels", lambda lb: lb["name"]))
    return latest.groupBy("org", "repo").agg(
        F.count("*").alias("issues"),
        F.count_if(kind == "UserStoryIssue").alias("stories"),
        F.count_if(kind == "FeatureIssue").alias("features"),
        F.count_if(kind == "FunctionalityIssue").alias("functionalities"),
        F.count_if(kind == "Issue").alias("others"),
        F.count_if(F.col("state") == "open").alias("open"),
        F.count_if("has_criteria").alias("with_criteria"),
    )


def stale_open_issues(issue_listings: DataFrame, as_of: str, days: int) -> DataFrame:
    """Open documentation issues whose last update is more than ``days`` days before ``as_of``."""
    latest = latest_doc_issues(issue_listings, ["state", "title", "updated_at"])
    ref = F.to_timestamp(F.lit(as_of))
    idle = F.floor((F.unix_micros(ref) - F.unix_micros("updated_at")) / F.lit(86_400 * 1_000_000)).cast("bigint")
    return latest.where(
        (F.col("state") == "open") & (F.col("updated_at") < ref - F.make_interval(days=F.lit(days)))
    ).select(*KEY, "title", "updated_at", idle.alias("idle_days"))


def monthly_backlog(issue_listings: DataFrame) -> DataFrame:
    """Documentation issues opened, closed and standing open at the end, per repository and UTC month.

    A repository's months run from its first opening to the last month in which any repository opens or
    closes an issue, silent months included.  A closed issue without a closing time stays open; one that
    was closed before it was opened closes when it opens."""
    latest = latest_doc_issues(issue_listings, ["state", "created_at", "closed_at"])
    closed_at = F.when((F.col("state") == "closed") & F.col("closed_at").isNotNull(), F.greatest("closed_at", "created_at"))
    moves = F.array(
        F.struct(F.trunc("created_at", "month").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.trunc(closed_at, "month").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    moved = latest.select("org", "repo", F.explode(moves).alias("m")).where("m.month is not null")
    counts = moved.groupBy("org", "repo", "m.month").agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
    last = counts.agg(F.max("month")).scalar()
    months = counts.groupBy("org", "repo").agg(F.min("month").alias("first")).withColumn("last", last)
    every = months.select("org", "repo", F.explode(F.sequence("first", "last", F.make_interval(months=F.lit(1)))).alias("month"))
    # a repository has as many rows here as months, however many issues it holds
    so_far = Window.partitionBy("org", "repo").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = every.join(counts, ["org", "repo", "month"], "left").fillna(0, ["opened", "closed"])
    return filled.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def closed_cycle_hours(issue_listings: DataFrame) -> DataFrame:
    """Creation-to-close hours of each closed documentation issue (latest rows)."""
    latest = latest_doc_issues(issue_listings, ["state", "created_at", "closed_at"])
    return latest.where((F.col("state") == "closed") & F.col("closed_at").isNotNull()).select(
        *KEY, hours_between(F.col("closed_at"), F.col("created_at")).alias("hours")
    )


def issue_cycle_times(issue_listings: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum cycle hours per repository."""
    return closed_cycle_hours(issue_listings).groupBy("org", "repo").agg(
        F.count("*").alias("closed_issues"),
        F.avg("hours").alias("mean_hours"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
    )


def approx_cycle_time_quantiles(issue_listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per repository from a mergeable quantile sketch; rank
    error is at most n / accuracy."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        closed_cycle_hours(issue_listings)
        .groupBy("org", "repo")
        .agg(F.count("*").alias("closed_issues"), q.alias("q"))
        .select("org", "repo", "closed_issues", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def _last_by_position(value: Column) -> Column:
    return F.max_by(value, F.struct("event_pos", "event_id"))


def reopen_counts(timeline: DataFrame) -> DataFrame:
    """Closes, reopens and the last of the two per issue, from its timeline."""
    ev = timeline.where(F.col("event").isin("closed", "reopened"))
    return ev.groupBy(*KEY).agg(
        F.count_if(F.col("event") == "closed").alias("closes"),
        F.count_if(F.col("event") == "reopened").alias("reopens"),
        _last_by_position(F.col("event")).alias("last_action"),
    )


def label_churn_monthly(normalized: DataFrame) -> DataFrame:
    """Labels added and removed per UTC month and label, with the issues touched."""
    ev = normalized.where(
        F.col("action").isin("labeled", "unlabeled") & F.col("label").isNotNull() & F.col("timestamp").isNotNull()
    )
    month = F.substring("timestamp", 1, 7)
    return ev.groupBy(month.alias("month"), "label").agg(
        F.count_if(F.col("action") == "labeled").alias("added"),
        F.count_if(F.col("action") == "unlabeled").alias("removed"),
        F.count_distinct(*KEY).alias("issues"),
    )


def current_assignments(timeline: DataFrame) -> DataFrame:
    """(issue key, assignee) pairs whose last assignment event is 'assigned'."""
    ev = timeline.where(F.col("event").isin("assigned", "unassigned") & F.col("assignee").isNotNull())
    last = ev.groupBy(*KEY, "assignee").agg(_last_by_position(F.col("event")).alias("last"))
    return last.where(F.col("last") == "assigned").select(*KEY, "assignee")


def assignee_workload(timeline: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Open issues per login whose last assignment event for the issue is 'assigned'."""
    open_keys = latest_listings.where(F.col("state") == "open").select(*KEY)
    return (
        current_assignments(timeline)
        .join(open_keys, KEY, "left_semi")
        .groupBy("assignee")
        .agg(F.count("*").alias("open_issues"))
    )


def current_milestones(timeline: DataFrame) -> DataFrame:
    """The milestone each issue's last milestone event puts it in; issues outside any are left out."""
    ev = timeline.where(F.col("event").isin("milestoned", "demilestoned") & F.col("milestone").isNotNull())
    last = ev.groupBy(*KEY).agg(_last_by_position(F.struct("event", "milestone")).alias("last"))
    return last.where(F.col("last.event") == "milestoned").select(*KEY, F.col("last.milestone").alias("milestone"))


def milestone_progress(timeline: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Issues whose last milestone event puts them in a milestone, and how many are closed."""
    states = latest_listings.select(*KEY, "state")
    return (
        current_milestones(timeline).join(states, KEY, "left")
        .groupBy("milestone")
        .agg(F.count("*").alias("issues"), F.count_if(F.col("state") == "closed").alias("closed"))
    )


def distinct_comments(issue_comments: DataFrame, *columns) -> DataFrame:
    """One row per comment_id with the given columns (repeated rows are copies)."""
    return issue_comments.select("comment_id", *columns).distinct()


def comment_activity_daily(issue_comments: DataFrame) -> DataFrame:
    """Distinct comments, commenters and issues per repository and UTC day."""
    comments = distinct_comments(
        issue_comments, "org", "repo", F.to_date("created_at").alias("day"), F.col("user.login").alias("login"), "number"
    )
    return comments.groupBy("org", "repo", "day").agg(
        F.count("*").alias("comments"),
        F.count_distinct("login").alias("commenters"),
        F.count_distinct("number").alias("issues"),
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, spread: Column, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered ``rank_pos`` from 1.

    A hot group is cut into ``buckets`` by ``spread``; each bucket keeps its own first k
    and only those candidates meet in the final ranking, so no task ever sorts a whole
    group.  The result is exact: the overall first k lie among the buckets' first k.
    """
    bucket = F.pmod(F.xxhash64(spread), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = staged.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("rank_pos", F.row_number().over(final).cast("int")).where(F.col("rank_pos") <= k)


def top_commenters_per_repo(issue_comments: DataFrame, k: int = 5) -> DataFrame:
    """Per repository, the ``k`` logins with most distinct comments (ties by login)."""
    counts = (
        issue_comments.where(F.col("user.login").isNotNull())
        .groupBy("org", "repo", F.col("user.login").alias("login"))
        .agg(F.count_distinct("comment_id").alias("comments"))
    )
    ranked = top_k_per_group(
        counts, ["org", "repo"], [F.col("comments").desc(), F.col("login").asc()], k, F.col("login")
    )
    return ranked.select("org", "repo", "rank_pos", "login", "comments")


def approx_distinct_commenters(issue_comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct commenters per repository (relative error rsd)."""
    comments = distinct_comments(issue_comments, "org", "repo", F.col("user.login").alias("login"))
    return comments.groupBy("org", "repo").agg(
        F.approx_count_distinct("login", rsd).alias("commenters"),
        F.count("*").alias("comments"),
    )


def harvest_lag(issue_listings: DataFrame) -> DataFrame:
    """Per repository and fetch day, hours between an issue's update and its fetch."""
    rows = issue_listings.select("listing_id", "org", "repo", "fetched_at", "updated_at").distinct()
    lag = hours_between(F.col("fetched_at"), F.col("updated_at"))
    return rows.groupBy("org", "repo", F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count("*").alias("rows"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
        F.count_if(lag < 0).alias("negative"),
    )


def time_to_first_comment(issue_comments: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Hours from an issue's creation to its earliest comment (by time)."""
    first = issue_comments.groupBy(*KEY).agg(F.min("created_at").alias("first_comment_at"))
    return first.join(latest_listings.select(*KEY, "created_at"), KEY, "inner").select(
        *KEY,
        "created_at",
        "first_comment_at",
        hours_between(F.col("first_comment_at"), F.col("created_at")).alias("wait_hours"),
    )


@F.pandas_udf(StringType())
def normalized_title(titles: pd.Series) -> pd.Series:
    """NFKC, lower case, outer white space removed and inner runs made one space."""

    def norm(t):
        if t is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", t).lower().split())

    return titles.map(norm)


def duplicate_titles(issue_listings: DataFrame) -> DataFrame:
    """Groups of two or more issues of a repository with the same normalized title."""
    ship_package(issue_listings.sparkSession)
    latest = latest_doc_issues(issue_listings, ["title"])
    normed = latest.select(*KEY, normalized_title("title").alias("normalized_title")).where(
        F.col("normalized_title").isNotNull() & (F.col("normalized_title") != "")
    )
    return (
        normed.groupBy("org", "repo", "normalized_title")
        .agg(F.array_sort(F.collect_list("number")).alias("numbers"), F.count("*").alias("issues"))
        .where(F.col("issues") >= 2)
    )


def label_drift(timeline: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Issues whose documentation labels replayed from the timeline differ from their listed ones."""
    ev = timeline.where(F.col("event").isin("labeled", "unlabeled") & F.col("label").isin(*DOC_LABELS))
    last = ev.groupBy(*KEY, "label").agg(_last_by_position(F.col("event")).alias("last"))
    replayed = last.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("last") == "labeled", F.col("label")))).alias("replayed")
    )
    names = F.transform("labels", lambda lb: lb["name"])
    listed = latest_listings.select(
        *KEY,
        F.array_sort(F.array_distinct(F.filter(names, lambda n: F.coalesce(n.isin(*DOC_LABELS), F.lit(False))))).alias("listed"),
    )
    return replayed.join(listed, KEY, "inner").where(F.col("replayed") != F.col("listed")).select(*KEY, "replayed", "listed")


def issue_version_history(issue_listings: DataFrame) -> DataFrame:
    """One row per issue version (distinct updated_at) with its validity interval."""
    versions = issue_listings.groupBy(*KEY, "updated_at").agg(
        F.max_by(F.struct("title", "state"), F.struct(F.col("fetched_at"), -F.col("listing_id"))).alias("v")
    )
    nxt = F.lead("updated_at").over(Window.partitionBy(*KEY).orderBy("updated_at"))
    return versions.select(
        *KEY,
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        F.col("v.title").alias("title"),
        F.col("v.state").alias("state"),
    )


# Positions per block when counting earlier events, so no task sorts more than a block.
POSITION_BLOCK = 4096


def ones_before(staged: DataFrame, group: list[str], block: int = POSITION_BLOCK) -> DataFrame:
    """Add ``ones_before``: for each row, the number of rows of its ``group`` with ``bit`` 1
    at a smaller ``event_pos``.

    Positions are cut into blocks.  Block totals are one small row per block, and a running
    sum over them gives what earlier blocks hold; a running sum inside the block gives the
    rest.  So a group of any size is sorted only block by block."""
    blocked = staged.withColumn("_blk", F.floor(F.col("event_pos") / F.lit(block)).cast("bigint"))
    totals = blocked.groupBy(*group, "_blk").agg(F.sum("bit").alias("_ones"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_blk", F.coalesce(F.sum("_ones").over(earlier_blocks), F.lit(0)).alias("_off"))
    earlier_rows = (
        Window.partitionBy(*group, "_blk").orderBy("event_pos").rangeBetween(Window.unboundedPreceding, -1)
    )
    within = blocked.withColumn("_in", F.coalesce(F.sum("bit").over(earlier_rows), F.lit(0)))
    return within.join(offsets, [*group, "_blk"]).select(
        *[c for c in staged.columns], (F.col("_off") + F.col("_in")).alias("ones_before")
    )


def _bit_levels(top: Column) -> Column:
    """Levels 0..floor(log2(top)) for a positive ``top``, none otherwise."""
    return F.when(top > 0, F.sequence(F.lit(0), F.floor(F.log2(top)).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def _time_ranks(events: DataFrame) -> DataFrame:
    """Add to each event ``r``, how many events of its issue are earlier, and ``events``, how many there are.

    Events are ranked within an hour, and a running sum over the issue's hours gives what lies before,
    so no task sorts all events of an issue."""
    hourly = events.withColumn("hour", F.date_trunc("hour", "created_at"))
    issue = Window.partitionBy(*KEY)
    before = issue.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy(*KEY, "hour").agg(F.count("*").alias("n")).select(
        *KEY, "hour", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(issue).alias("events")
    )
    within = F.rank().over(Window.partitionBy(*KEY, "hour").orderBy("created_at")) - 1
    ranked = hourly.withColumn("within", within).join(hours, [*KEY, "hour"])
    return ranked.select(*events.columns, (F.col("earlier") + F.col("within")).alias("r"), "events")


def timeline_order_anomalies(issue_events: DataFrame) -> DataFrame:
    """Per issue, pairs of events whose position order and time order disagree.

    Counted without pairing events.  Each event gets a rank r that orders times (equal
    times, equal r); a pair with r_i > r_j is counted once, at the highest bit where r_i and
    r_j differ.  At each bit level the events sharing the higher bits form one group, and
    in position order every event whose bit is 0 adds the number of earlier events of its
    group whose bit is 1 (``ones_before``).  The levels are about log2(events).
    """
    ev = (
        issue_events.where(F.col("created_at").isNotNull())
        .select(*KEY, "event_id", "event_pos", "created_at")
        .distinct()
    )
    exploded = _time_ranks(ev).select(
        *KEY, "event_pos", "events", "r", F.explode(_bit_levels(F.col("events") - 1)).alias("level")
    )
    staged = exploded.select(
        *KEY, "event_pos", "events", "level",
        F.expr("shiftright(r, level + 1)").alias("prefix"),
        F.expr("shiftright(r, level) & 1").cast("bigint").alias("bit"),
    )
    counted = ones_before(staged, [*KEY, "level", "prefix"])
    return (
        counted.groupBy(*KEY)
        .agg(
            F.max("events").cast("bigint").alias("events"),
            F.sum(F.when(F.col("bit") == 0, F.col("ones_before")).otherwise(F.lit(0))).cast("bigint").alias("inversions"),
        )
        .where(F.col("inversions") > 0)
    )


def sample_issues_for_review(issue_listings: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of min(k, n) documentation issues per repository.

    Each issue draws a pseudo-random score from a hash of the seed and its key, which does
    not depend on partitioning; the k lowest scores per repository are kept."""
    latest = latest_doc_issues(issue_listings, ["title", "state"])
    score = F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY])
    scored = latest.withColumn("_score", score)
    picked = top_k_per_group(scored, ["org", "repo"], [F.col("_score"), F.col("number")], k, F.col("number"))
    return picked.select(*KEY, "title", "state")


# -- reference SQL (DuckDB) ---------------------------------------------------------------

DEFAULT_AS_OF = "2026-10-01 00:00:00"
DEFAULT_STALE_DAYS = 90

_DOC_LATEST = render.latest_rows_sql(where=f"list_contains({render.DOC_LABELS_SQL}, query_label)")

MONTHLY_BACKLOG_SQL = f"""
WITH issues AS (
  SELECT org, repo, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS opened,
         CASE WHEN state = 'closed' THEN CAST(date_trunc('month', greatest(closed_at, created_at) AT TIME ZONE 'UTC') AS DATE) END AS closed,
         closed_at
  FROM {_DOC_LATEST}),
moves AS (SELECT org, repo, opened, CASE WHEN closed_at IS NOT NULL THEN closed END AS closed FROM issues),
months AS (
  SELECT org, repo, CAST(unnest(generate_series(CAST(min(opened) AS TIMESTAMP),
         CAST((SELECT greatest(max(opened), max(closed)) FROM moves) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM moves GROUP BY org, repo)
SELECT m.org, m.repo, m.month, count(*) FILTER (WHERE i.opened = m.month) AS opened, count(*) FILTER (WHERE i.closed = m.month) AS closed,
       count(*) FILTER (WHERE i.opened <= m.month AND (i.closed IS NULL OR i.closed > m.month)) AS open_at_end
FROM months m JOIN moves i ON i.org = m.org AND i.repo = m.repo
GROUP BY m.org, m.repo, m.month
"""
_KEPT_EVENTS = f"({KEPT_EVENTS_SQL})"


def _hours_sql(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 3600000000.0)"


STALE_OPEN_ISSUES_SQL = f"""
SELECT org, repo, number, title, updated_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '{DEFAULT_AS_OF}+00') - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) AS idle_days
FROM {_DOC_LATEST}
WHERE state = 'open' AND updated_at < timezone('UTC', TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL {DEFAULT_STALE_DAYS} DAY)
"""

ISSUE_CYCLE_TIMES_SQL = f"""
SELECT org, repo, count(*) AS closed_issues, avg(h) AS mean_hours, min(h) AS min_hours, max(h) AS max_hours
FROM (SELECT org, repo, {_hours_sql('closed_at', 'created_at')} AS h FROM {_DOC_LATEST}
      WHERE state = 'closed' AND closed_at IS NOT NULL)
GROUP BY org, repo
"""

REOPEN_COUNTS_SQL = f"""
SELECT org, repo, number, count(*) FILTER (WHERE event = 'closed') AS closes,
       count(*) FILTER (WHERE event = 'reopened') AS reopens,
       arg_max(event, (event_pos, event_id)) AS last_action
FROM {_KEPT_EVENTS}
WHERE event IN ('closed', 'reopened')
GROUP BY org, repo, number
"""

LABEL_CHURN_SQL = f"""
SELECT substr(timestamp, 1, 7) AS month, label,
       count(*) FILTER (WHERE action = 'labeled') AS added,
       count(*) FILTER (WHERE action = 'unlabeled') AS removed,
       count(DISTINCT (org, repo, number)) AS issues
FROM ({NORMALIZED_EVENTS_SQL})
WHERE action IN ('labeled', 'unlabeled') AND label IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

ASSIGNEE_WORKLOAD_SQL = f"""
SELECT a.assignee, count(*) AS open_issues
FROM (SELECT org, repo, number, assignee, arg_max(event, (event_pos, event_id)) AS last
      FROM {_KEPT_EVENTS}
      WHERE event IN ('assigned', 'unassigned') AND assignee IS NOT NULL
      GROUP BY org, repo, number, assignee) a
JOIN {render.latest_rows_sql()} l ON l.org = a.org AND l.repo = a.repo AND l.number = a.number
WHERE a.last = 'assigned' AND l.state = 'open'
GROUP BY a.assignee
"""

MILESTONE_PROGRESS_SQL = f"""
SELECT m.milestone, count(*) AS issues, count(*) FILTER (WHERE l.state = 'closed') AS closed
FROM (SELECT org, repo, number,
             arg_max(event, (event_pos, event_id)) AS last,
             arg_max(milestone, (event_pos, event_id)) AS milestone
      FROM {_KEPT_EVENTS}
      WHERE event IN ('milestoned', 'demilestoned') AND milestone IS NOT NULL
      GROUP BY org, repo, number) m
LEFT JOIN {render.latest_rows_sql()} l ON l.org = m.org AND l.repo = m.repo AND l.number = m.number
WHERE m.last = 'milestoned'
GROUP BY m.milestone
"""

COMMENT_ACTIVITY_DAILY_SQL = """
SELECT org, repo, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT comment_id) AS comments, count(DISTINCT "user".login) AS commenters,
       count(DISTINCT number) AS issues
FROM issue_comments
GROUP BY 1, 2, 3
"""

TOP_COMMENTERS_SQL = """
SELECT org, repo, CAST(r AS INTEGER) AS rank_pos, login, comments
FROM (SELECT org, repo, login, comments,
             row_number() OVER (PARTITION BY org, repo ORDER BY comments DESC, login) AS r
      FROM (SELECT org, repo, "user".login AS login, count(DISTINCT comment_id) AS comments
            FROM issue_comments WHERE "user".login IS NOT NULL GROUP BY 1, 2, 3))
WHERE r <= 5
"""

HARVEST_LAG_SQL = f"""
SELECT org, repo, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, count(*) AS rows,
       avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag < 0) AS negative
FROM (SELECT DISTINCT listing_id, org, repo, fetched_at, {_hours_sql('fetched_at', 'updated_at')} AS lag
      FROM issue_listings)
GROUP BY 1, 2, 3
"""

TIME_TO_FIRST_COMMENT_SQL = f"""
SELECT c.org, c.repo, c.number, l.created_at, c.first_comment_at,
       {_hours_sql('c.first_comment_at', 'l.created_at')} AS wait_hours
FROM (SELECT org, repo, number, min(created_at) AS first_comment_at FROM issue_comments GROUP BY ALL) c
JOIN {render.latest_rows_sql()} l ON l.org = c.org AND l.repo = c.repo AND l.number = c.number
"""

LABEL_DRIFT_SQL = f"""
SELECT r.org, r.repo, r.number, coalesce(r.replayed, []) AS replayed, l.listed
FROM (SELECT org, repo, number, list_sort(list(label) FILTER (WHERE last = 'labeled')) AS replayed
      FROM (SELECT org, repo, number, label, arg_max(event, (event_pos, event_id)) AS last
            FROM {_KEPT_EVENTS}
            WHERE event IN ('labeled', 'unlabeled') AND list_contains({render.DOC_LABELS_SQL}, label)
            GROUP BY ALL)
      GROUP BY ALL) r
JOIN (SELECT org, repo, number,
             list_sort(list_distinct(list_filter(list_transform(labels, lambda x: x.name),
                                                 lambda n: list_contains({render.DOC_LABELS_SQL}, n)))) AS listed
      FROM {render.latest_rows_sql()}) l
  ON l.org = r.org AND l.repo = r.repo AND l.number = r.number
WHERE coalesce(r.replayed, []) <> l.listed
"""

VERSION_HISTORY_SQL = """
SELECT org, repo, number, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current, title, state
FROM (SELECT * FROM issue_listings
      QUALIFY row_number() OVER (PARTITION BY org, repo, number, updated_at ORDER BY fetched_at DESC, listing_id) = 1)
WINDOW w AS (PARTITION BY org, repo, number ORDER BY updated_at)
"""

TIMELINE_INVERSIONS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, org, repo, number, event_pos, created_at
            FROM issue_events WHERE created_at IS NOT NULL),
counts AS (SELECT org, repo, number, count(*) AS events FROM ev GROUP BY ALL),
inv AS (SELECT a.org, a.repo, a.number, count(*) AS inversions
        FROM ev a JOIN ev b ON a.org = b.org AND a.repo = b.repo AND a.number = b.number
         AND a.event_pos < b.event_pos AND a.created_at > b.created_at
        GROUP BY ALL)
SELECT c.org, c.repo, c.number, c.events, i.inversions
FROM counts c JOIN inv i ON i.org = c.org AND i.repo = c.repo AND i.number = c.number
"""

DOC_COVERAGE_SQL = f"""
SELECT org, repo, count(*) AS issues,
       count(*) FILTER (WHERE list_contains(n, 'DocumentedUserStory')) AS stories,
       count(*) FILTER (WHERE NOT list_contains(n, 'DocumentedUserStory') AND list_contains(n, 'DocumentedFeature')) AS features,
       count(*) FILTER (WHERE NOT list_contains(n, 'DocumentedUserStory') AND NOT list_contains(n, 'DocumentedFeature')
                          AND list_contains(n, 'DocumentedFunctionality')) AS functionalities,
       count(*) FILTER (WHERE NOT list_has_any(n, {render.DOC_LABELS_SQL})) AS others,
       count(*) FILTER (WHERE state = 'open') AS open,
       count(*) FILTER (WHERE crit IS NOT NULL) AS with_criteria
FROM (SELECT org, repo, state, list_transform(labels, lambda x: x.name) AS n,
             CASE WHEN len({bodies.criteria_sql(bodies.section_sql('body', bodies.ACCEPTANCE_CRITERIA))}) > 0 THEN 1 END AS crit
      FROM {_DOC_LATEST})
GROUP BY org, repo
"""


# -- headings used in documentation bodies -----------------------------------------------

HEADING_LINE = r"(?dm)^#{2,3} [^\n]+"


def body_heading_inventory(issue_listings: DataFrame) -> DataFrame:
    """Per repository, the level-two and level-three headings its documentation issues use:
    how many issues (latest row per key) carry each heading and their share of the
    repository's issues.  Shows templates drifting from the documented parts."""
    lines = F.regexp_extract_all(F.col("body"), F.lit(HEADING_LINE), 0)
    entries = F.array_distinct(
        F.filter(
            F.transform(
                lines,
                lambda h: F.struct(
                    F.length(F.regexp_extract(h, r"^(#+)", 1)).alias("level"),
                    F.btrim(F.regexp_replace(h, r"^#+ ", ""), F.lit(bodies.text.WHITE_SPACE)).alias("heading"),
                ),
            ),
            lambda e: e["heading"] != F.lit(""),
        )
    )
    latest = latest_doc_issues(issue_listings.withColumn("headings", entries), ["headings"])
    used = latest.select("org", "repo", F.explode("headings").alias("e")).groupBy(
        "org", "repo", F.col("e.level").alias("level"), F.col("e.heading").alias("heading")
    ).agg(F.count("*").alias("issues"))
    totals = latest.groupBy("org", "repo").agg(F.count("*").alias("repo_issues"))
    return used.join(totals, ["org", "repo"]).select(
        "org", "repo", "level", "heading", "issues", (F.col("issues") / F.col("repo_issues")).alias("share")
    )


HEADING_INVENTORY_SQL = f"""
WITH latest AS {_DOC_LATEST},
entries AS (
  SELECT DISTINCT org, repo, number, CAST(length(regexp_extract(h, '^(#+)', 1)) AS INTEGER) AS level,
         trim(regexp_replace(h, '^#+ ', ''), {bodies._WS_SQL}) AS heading
  FROM (SELECT org, repo, number, unnest(regexp_extract_all(body, '(?m)^#{{2,3}} [^\\n]+')) AS h FROM latest)),
totals AS (SELECT org, repo, count(*) AS repo_issues FROM latest GROUP BY org, repo)
SELECT e.org, e.repo, e.level, e.heading, count(*) AS issues, count(*) / any_value(t.repo_issues) AS share
FROM entries e JOIN totals t ON t.org = e.org AND t.repo = e.repo
WHERE e.heading <> ''
GROUP BY e.org, e.repo, e.level, e.heading
"""
