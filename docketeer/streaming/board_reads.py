"""Project boards kept current from the item page feed as a stream.

A board is read page by page, and a read counts once it is complete: all its pages are usable, none is
missing between the first and the last, and the last one says that no page follows.  Pages arrive in any
order, and a page that failed may arrive long after its read was complete.  The read then no longer
counts and the board's previous complete read counts again.

The stream therefore decides nothing.  It decodes each page once and appends it to a keyed table; which
reads count is worked out on reading, from one small row per page.  So there is no stream state that
grows or has to be taken back, and a restart continues after the last page that was appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.projects import RESOLVED_STATUS_SQL, STATUS_FIELDS, resolve_board_status
from ..session import job_dir
from ..sources.board_items import BOARD_ITEMS_SQL, number_items, page_items, read_is_complete
from ..sources.catalog import board_field_options, failure_reason_sql
from ..sources.listings import KEY
from ..tables import read_table
from . import keyed_log
from .jobs import read_stream, run_to_log

PAGES_SCHEMA = (
    "fetch_id bigint, project_id string, page_no int, page_id bigint, failed boolean, last boolean, "
    "items array<struct<org:string,repo:string,number:bigint,values:array<string>>>"
)


def landed_pages(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Append the pages that have landed since the last call and return all decoded pages."""
    run_to_log(page_items(read_stream(spark, root, "item_pages")), state_dir, PAGES_SCHEMA, ["page_id"], output_mode="append")
    rows = keyed_log.read_rows(spark, f"{state_dir}/table", PAGES_SCHEMA)
    return keyed_log.latest_per_key(rows, ["page_id"], F.col(keyed_log.BATCH_COL)).drop(keyed_log.BATCH_COL)


def complete_reads(pages: DataFrame) -> DataFrame:
    """project_id and fetch_id of every complete read among decoded pages."""
    reads = pages.groupBy("project_id", "fetch_id").agg(read_is_complete().alias("complete"))
    return reads.where("complete").select("project_id", "fetch_id")


def stream_board_items(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Board items of every complete board read, maintained as item pages land."""
    pages = landed_pages(spark, root, state_dir or job_dir(spark, "board_pages", root))
    return number_items(pages.join(complete_reads(pages).select("fetch_id"), "fetch_id", "left_semi"))


def stream_board_item_statuses(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Status, priority, size and MoSCoW of every item of a complete board read, as the
    item pages land: the streamed items resolved against the boards' field options."""
    items = stream_board_items(spark, root, state_dir)
    return resolve_board_status(items, board_field_options(read_table(spark, root, "catalog_pages")))


def stream_board_statuses(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Every issue's current board statuses, as item pages land: those of each board's newest complete
    read, ordered by board and place on it.  A newest read without items empties its board."""
    pages = landed_pages(spark, root, state_dir or job_dir(spark, "board_pages", root))
    newest = complete_reads(pages).groupBy("project_id").agg(F.max("fetch_id").alias("fetch_id"))
    items = number_items(pages.join(newest, ["project_id", "fetch_id"], "left_semi"))
    resolved = resolve_board_status(items, board_field_options(read_table(spark, root, "catalog_pages")))
    status = F.struct("project_id", *[name for name, _ in STATUS_FIELDS])
    placed = F.sort_array(F.collect_list(F.struct("project_id", "item_pos", status.alias("status"))))
    return resolved.groupBy(*KEY).agg(placed.alias("placed")).select(*KEY, F.transform("placed", lambda p: p["status"]).alias("project_statuses"))


# -- reference SQL (DuckDB), over the whole feed --------------------------------------------

COMPLETE_READS_SQL = f"""
SELECT project_id, fetch_id FROM (
  SELECT *, r IS NULL AND coalesce(json_extract_string(CASE WHEN r IS NULL THEN payload END,
                                   '$.data.node.items.pageInfo.hasNextPage') = 'false', false) AS last
  FROM (SELECT *, {failure_reason_sql()} AS r FROM item_pages))
GROUP BY project_id, fetch_id
HAVING count(r) = 0 AND count(DISTINCT page_no) = max(page_no) - min(page_no) + 1 AND arg_max(last, (page_no, page_id))
"""

COMPLETE_READ_ITEMS_SQL = f"""
SELECT fetch_id, project_id, item_pos, org, repo, number, "values" FROM ({BOARD_ITEMS_SQL})
WHERE fetch_id IN (SELECT fetch_id FROM ({COMPLETE_READS_SQL}))
"""

COMPLETE_READ_STATUSES_SQL = f"""
SELECT * FROM ({RESOLVED_STATUS_SQL})
WHERE fetch_id IN (SELECT fetch_id FROM ({COMPLETE_READS_SQL}))
"""

CURRENT_STATUSES_SQL = f"""
SELECT org, repo, number,
       list({{'project_id': project_id, 'status': status, 'priority': priority, 'size': size, 'moscow': moscow}}
            ORDER BY project_id, item_pos) AS project_statuses
FROM ({RESOLVED_STATUS_SQL})
WHERE fetch_id IN (SELECT max(fetch_id) FROM ({COMPLETE_READS_SQL}) GROUP BY project_id)
GROUP BY org, repo, number
"""
