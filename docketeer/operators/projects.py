"""Project boards: title filtering, status resolution and statuses per issue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.board_items import BOARD_ITEMS_SQL, NEWEST_READS_SQL, WHOLE_READS_SQL, scan_board_items
from ..sources.catalog import FIELD_OPTIONS_SQL, REPOSITORY_BOARDS_SQL
from ..sources.config import OK_ENTRIES_SQL
from ..sources.listings import KEY
from .issues import DEFAULT_CONFIG_ID, SCOPED_LISTINGS_SQL
from .joins import broadcast_if_small

# Board fields a single-select value can resolve to, in precedence order.
STATUS_FIELDS = (("status", "Status"), ("priority", "Priority"), ("size", "Size"), ("moscow", "MoSCoW"))

STATUS_STRUCT = "struct<project_title:string,status:string,priority:string,size:string,moscow:string>"
STATUS_LIST = f"array<{STATUS_STRUCT}>"


def board_title_filter(entries: DataFrame, boards: DataFrame) -> DataFrame:
    """Pair configured entries with their repository's boards and keep boards whose title
    passes the entry's filter: an empty filter keeps all, otherwise the exact title must be
    listed.  Only boards are filtered."""
    paired = broadcast_if_small(entries).join(boards, ["org", "repo"], "inner")
    keep = (F.size("title_filter") == 0) | F.coalesce(F.array_contains("title_filter", F.col("project_title")), F.lit(False))
    return paired.where(keep).select("entry_pos", "org", "repo", "board_pos", "project_id", "project_title")


def _goes_to(opts: Column, earlier: list[Column]):
    """Predicate: a value belongs to the field with options ``opts`` and to none before it."""

    def test(v: Column) -> Column:
        # an option list that holds a null gives null, not false, for a value it lacks
        listed = lambda options: F.coalesce(F.array_contains(options, v), F.lit(False))
        cond = listed(opts)
        for prior in earlier:
            cond = cond & ~listed(prior)
        return cond

    return test


def _resolved(values: Column, options: Column) -> list[Column]:
    """Each value goes to the first field whose option list contains it; the last value
    given to a field wins."""
    out = []
    earlier: list[Column] = []
    for alias, field in STATUS_FIELDS:
        opts = F.coalesce(options[field], F.array().cast("array<string>"))
        out.append(F.try_element_at(F.filter(values, _goes_to(opts, list(earlier))), F.lit(-1)).alias(alias))
        earlier.append(opts)
    return out


def resolve_board_status(board_items: DataFrame, field_options: DataFrame) -> DataFrame:
    """Status, priority, size and MoSCoW of each board item from its board's field options.

    The options table holds one small row per board; the join lets adaptive execution pick
    a broadcast when its measured size is under the threshold and a shuffle join otherwise.
    """
    joined = board_items.join(field_options, "project_id", "left")
    return joined.select(
        "fetch_id",
        "item_pos",
        "project_id",
        *KEY,
        *_resolved(F.col("values"), F.col("options")),
    )


def statuses_per_issue(
    kept_boards: DataFrame, resolved_items: DataFrame, mine_projects: bool = True
) -> DataFrame:
    """All board statuses of each issue key, ordered by entry, board and item position.

    ``kept_boards`` are the title-filtered boards of one configuration (``board_title_filter``)
    and ``resolved_items`` the items of each board's newest complete read with their
    statuses.  A board kept under two entries repeats its statuses.
    """
    if not mine_projects:
        return resolved_items.sparkSession.createDataFrame(
            [], f"org string, repo string, number bigint, project_statuses {STATUS_LIST}"
        )
    visits = resolved_items.join(
        broadcast_if_small(kept_boards.select("entry_pos", "board_pos", "project_id", "project_title")), "project_id"
    )
    entry = F.struct(
        "entry_pos",
        "board_pos",
        "item_pos",
        F.struct("project_title", *[a for a, _ in STATUS_FIELDS]).alias("s"),
    )
    return (
        visits.groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("visits"))
        .select(*KEY, F.transform("visits", lambda v: v["s"]).cast(STATUS_LIST).alias("project_statuses"))
    )


def board_statuses(
    entries: DataFrame, boards: DataFrame, item_pages: DataFrame, field_options: DataFrame, mine_projects: bool
) -> DataFrame:
    """statuses_per_issue from the parsed configuration, the board lists and the landed item
    pages.  Pages of boards the configuration does not keep are dropped before any payload
    is parsed."""
    kept = board_title_filter(entries, boards)
    kept_ids = broadcast_if_small(kept.select("project_id").distinct())
    pages = item_pages.join(kept_ids, "project_id", "left_semi")
    items = scan_board_items(pages, newest=True)
    resolved = resolve_board_status(items, field_options.join(kept_ids, "project_id", "left_semi"))
    return statuses_per_issue(kept, resolved, mine_projects)


def attach_board_statuses(issue_keys: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every issue key with its statuses ([] when none) and linked_to_project."""
    joined = issue_keys.join(statuses, KEY, "left")
    lst = F.coalesce(F.col("project_statuses"), F.array().cast(STATUS_LIST))
    return joined.select(*KEY, (F.size(lst) > 0).alias("linked_to_project"), lst.alias("project_statuses"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------


def _resolved_sql(values: str = '"values"', options: str = "options") -> str:
    cols = []
    earlier: list[str] = []
    for alias, field in STATUS_FIELDS:
        opts = f"coalesce({options}['{field}'], CAST([] AS VARCHAR[]))"
        cond = " AND ".join([f"list_contains({opts}, v)"] + [f"NOT list_contains({e}, v)" for e in earlier])
        cols.append(f"list_filter({values}, lambda v: coalesce({cond}, false))[-1] AS {alias}")
        earlier.append(opts)
    return ",\n       ".join(cols)


RESOLVED_STATUS_SQL = f"""
SELECT i.fetch_id, i.item_pos, i.project_id, i.org, i.repo, i.number,
       {_resolved_sql('i."values"', 'o.options')}
FROM ({BOARD_ITEMS_SQL}) i LEFT JOIN ({FIELD_OPTIONS_SQL}) o ON o.project_id = i.project_id
"""

KEPT_BOARDS_SQL = f"""
SELECT e.entry_pos, e.org, e.repo, b.board_pos, b.project_id, b.project_title
FROM {OK_ENTRIES_SQL} e JOIN ({REPOSITORY_BOARDS_SQL}) b ON b.org = e.org AND b.repo = e.repo
WHERE e.config_id = {DEFAULT_CONFIG_ID}
  AND (len(e.title_filter) = 0 OR coalesce(list_contains(e.title_filter, b.project_title), false))
"""

BOARD_STATUS_DISTRIBUTION_SQL = f"""
SELECT project_id, status, count(*) AS items, count(DISTINCT (org, repo, number)) AS distinct_issues
FROM ({RESOLVED_STATUS_SQL}) WHERE fetch_id IN {NEWEST_READS_SQL}
GROUP BY project_id, status
"""

STATUSES_PER_ISSUE_SQL = f"""
WITH kept AS ({KEPT_BOARDS_SQL}),
items AS (SELECT * FROM ({RESOLVED_STATUS_SQL})
          WHERE project_id IN (SELECT project_id FROM kept) AND fetch_id IN {NEWEST_READS_SQL})
SELECT i.org, i.repo, i.number,
       list({{'project_title': k.project_title, 'status': i.status, 'priority': i.priority,
              'size': i.size, 'moscow': i.moscow}} ORDER BY k.entry_pos, k.board_pos, i.item_pos) AS project_statuses
FROM items i JOIN kept k ON k.project_id = i.project_id
WHERE (SELECT mine_projects FROM scope_configs WHERE config_id = {DEFAULT_CONFIG_ID})
GROUP BY i.org, i.repo, i.number
"""

ATTACHED_STATUSES_SQL = f"""
SELECT k.org, k.repo, k.number, coalesce(len(s.project_statuses), 0) > 0 AS linked_to_project,
       coalesce(s.project_statuses, []) AS project_statuses
FROM (SELECT DISTINCT org, repo, number FROM ({SCOPED_LISTINGS_SQL})) k
LEFT JOIN ({STATUSES_PER_ISSUE_SQL}) s ON s.org = k.org AND s.repo = k.repo AND s.number = k.number
"""


# -- status movement between board reads -------------------------------------------------


def board_status_changes(resolved_items: DataFrame, reads: DataFrame) -> DataFrame:
    """Per board, how each issue's status moved between successive complete reads.

    ``resolved_items`` are ``resolve_board_status`` rows and ``reads`` all ``whole_reads``, so that a
    read which found the board empty removes its issues.  An issue listed twice on one read
    counts with its last item.  'added' and 'removed' mark issues that appear on or leave
    the board; 'moved' marks a changed status (null-safe)."""
    per_read = resolved_items.groupBy("project_id", "fetch_id", *KEY).agg(
        F.max_by("status", "item_pos").alias("status")
    )
    # reads of one board are few, so ordering them is a window over a small table
    previous = F.lag("fetch_id").over(Window.partitionBy("project_id").orderBy("fetch_id"))
    pairs = reads.select("project_id", "fetch_id", previous.alias("previous_fetch_id")).where(
        F.col("previous_fetch_id").isNotNull()
    )
    new = per_read.join(pairs, ["project_id", "fetch_id"]).select(
        "project_id", "fetch_id", "previous_fetch_id", *KEY, F.col("status").alias("new_status"), F.lit(True).alias("_new")
    )
    old = per_read.withColumnRenamed("fetch_id", "previous_fetch_id").join(pairs, ["project_id", "previous_fetch_id"]).select(
        "project_id", "fetch_id", "previous_fetch_id", *KEY, F.col("status").alias("old_status"), F.lit(True).alias("_old")
    )
    both = new.join(old, ["project_id", "fetch_id", "previous_fetch_id", *KEY], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.col("old_status").eqNullSafe(F.col("new_status")), "moved")
    )
    return both.select(
        "project_id", "fetch_id", "previous_fetch_id", *KEY, change.alias("change"), "old_status", "new_status"
    ).where(F.col("change").isNotNull())


BOARD_STATUS_CHANGES_SQL = f"""
WITH r AS ({RESOLVED_STATUS_SQL}),
per_read AS (SELECT project_id, fetch_id, org, repo, number, arg_max(status, item_pos) AS status
             FROM r GROUP BY project_id, fetch_id, org, repo, number),
pairs AS (SELECT * FROM (SELECT project_id, fetch_id,
                                lag(fetch_id) OVER (PARTITION BY project_id ORDER BY fetch_id) AS previous_fetch_id
                         FROM ({WHOLE_READS_SQL}))
          WHERE previous_fetch_id IS NOT NULL),
new AS (SELECT p.*, n.org, n.repo, n.number, n.status FROM pairs p
        JOIN per_read n ON n.project_id IS NOT DISTINCT FROM p.project_id AND n.fetch_id = p.fetch_id),
old AS (SELECT p.*, o.org, o.repo, o.number, o.status FROM pairs p
        JOIN per_read o ON o.project_id IS NOT DISTINCT FROM p.project_id AND o.fetch_id = p.previous_fetch_id)
SELECT * FROM (
  SELECT coalesce(n.project_id, o.project_id) AS project_id, coalesce(n.fetch_id, o.fetch_id) AS fetch_id,
         coalesce(n.previous_fetch_id, o.previous_fetch_id) AS previous_fetch_id,
         coalesce(n.org, o.org) AS org, coalesce(n.repo, o.repo) AS repo, coalesce(n.number, o.number) AS number,
         CASE WHEN o.fetch_id IS NULL THEN 'added' WHEN n.fetch_id IS NULL THEN 'removed'
              WHEN o.status IS DISTINCT FROM n.status THEN 'moved' END AS change,
         o.status AS old_status, n.status AS new_status
  FROM new n FULL OUTER JOIN old o
    ON n.project_id IS NOT DISTINCT FROM o.project_id AND n.fetch_id = o.fetch_id
   AND n.org = o.org AND n.repo = o.repo AND n.number = o.number)
WHERE change IS NOT NULL
"""
