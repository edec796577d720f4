"""Board item pages: one row per item of every complete board read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .catalog import SINGLE_SELECT, failure_reason, failure_reason_sql

ITEMS_SCHEMA = (
    "struct<data:struct<node:struct<items:struct<"
    "pageInfo:struct<endCursor:string,hasNextPage:boolean>,"
    "nodes:array<struct<"
    "content:struct<number:bigint,repository:struct<name:string,owner:struct<login:string>>>,"
    "fieldValues:struct<nodes:array<struct<__typename:string,name:string>>>>>>>>>"
)


def item_fields(node):
    """The issue reference and selected values of one item node (content present).

    Of number, repository name and owner login, the first missing one and all after it
    become 0 or ''; values are the names of single-select field values, in order."""
    content = node["content"]
    number = content["number"]
    name = content["repository"]["name"]
    login = content["repository"]["owner"]["login"]
    return F.struct(
        F.when(number.isNull() | name.isNull(), F.lit("")).otherwise(F.coalesce(login, F.lit(""))).alias("org"),
        F.when(number.isNull(), F.lit("")).otherwise(F.coalesce(name, F.lit(""))).alias("repo"),
        F.coalesce(number, F.lit(0).cast("bigint")).alias("number"),
        F.transform(
            F.filter(
                F.coalesce(node["fieldValues"]["nodes"], F.array().cast("array<struct<__typename:string,name:string>>")),
                lambda v: v["__typename"] == SINGLE_SELECT,
            ),
            lambda v: v["name"],
        ).alias("values"),
    )


def read_is_complete() -> Column:
    """Aggregate over a board read's pages (as ``page_items`` gives them): all are usable, none is missing
    between the first and the last, and the last one says that no page follows."""
    gapless = F.max("page_no") - F.min("page_no") + 1 == F.size(F.collect_set("page_no"))
    return (F.count_if("failed") == 0) & gapless & F.max_by("last", F.struct("page_no", "page_id"))


def page_items(item_pages: DataFrame, *keep: str) -> DataFrame:
    """One row per landed page: failed (not usable), last (usable, and says that no page follows)
    and its items with content, in list order; ``keep`` names further columns to return."""
    reason = failure_reason(F.col("http_status"), F.col("payload"))
    items = F.from_json("payload", ITEMS_SCHEMA)["data"]["node"]["items"]
    kept = F.filter(items["nodes"], lambda n: n["content"].isNotNull())
    return item_pages.select(
        "fetch_id",
        "project_id",
        "page_no",
        "page_id",
        *keep,
        reason.isNotNull().alias("failed"),
        (reason.isNull() & F.coalesce(~items["pageInfo"]["hasNextPage"], F.lit(False))).alias("last"),
        F.coalesce(F.transform(kept, item_fields), F.array().cast(
            "array<struct<org:string,repo:string,number:bigint,values:array<string>>>"
        )).alias("items"),
    )


def scan_board_items(item_pages: DataFrame, newest: bool = False) -> DataFrame:
    """One row per board item (fetch_id, project_id, item_pos, org, repo, number, values).

    A board read (fetch_id) that lost any page gives no rows.  Items without content are
    dropped; item_pos numbers the kept items of a read in page and list order.  Of number,
    repository name and owner login, the first missing one and all after it become 0 or ''.
    With ``newest`` only each board's newest read that lost no page counts, even if it is empty.
    """
    return number_items(page_items(item_pages), newest)


def number_items(pages: DataFrame, newest: bool = False) -> DataFrame:
    """``scan_board_items`` of decoded pages (``page_items`` rows, each page once)."""
    # Numbering and completeness need every page of a read, so they are worked out on one
    # small row per page (a window per read over page ids and item counts); the decoded
    # pages then meet their offsets by page id, which spreads even a huge read evenly.
    read = Window.partitionBy("fetch_id")
    before = read.orderBy("page_no", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pages.select("project_id", "fetch_id", "page_no", "page_id", "failed", F.size("items").alias("n"))
    offsets = sizes.select(
        "project_id",
        "fetch_id",
        "page_id",
        F.count_if("failed").over(read).alias("failed_pages"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
    ).where(F.col("failed_pages") == 0)
    if newest:
        latest = F.max("fetch_id").over(Window.partitionBy("project_id"))
        offsets = offsets.withColumn("latest", latest).where(F.col("fetch_id") == F.col("latest"))
    items = pages.join(offsets.select("page_id", "offset"), "page_id").select(
        "fetch_id", "project_id", "offset", F.posexplode("items").alias("pos", "item")
    )
    return items.select(
        "fetch_id",
        "project_id",
        (F.col("offset") + F.col("pos")).cast("bigint").alias("item_pos"),
        "item.org",
        "item.repo",
        "item.number",
        "item.values",
    )


def whole_reads(item_pages: DataFrame) -> DataFrame:
    """project_id and fetch_id of every board read that lost no page, read without items included."""
    failed = failure_reason(F.col("http_status"), F.col("payload")).isNotNull()
    pages = item_pages.select("project_id", "fetch_id", failed.alias("failed"))
    return pages.groupBy("project_id", "fetch_id").agg(F.count_if("failed").alias("lost")).where("lost = 0").drop("lost")


# -- reference SQL (DuckDB) ---------------------------------------------------------------

_ITEMS_JSON = (
    '{"data":{"node":{"items":{"nodes":[{"content":{"number":"BIGINT","repository":'
    '{"name":"VARCHAR","owner":{"login":"VARCHAR"}}},"fieldValues":{"nodes":'
    '[{"__typename":"VARCHAR","name":"VARCHAR"}]}}]}}}}'
)

BOARD_ITEMS_SQL = f"""
WITH pages AS (
  SELECT fetch_id, project_id, page_no, page_id, r,
         from_json(CASE WHEN r IS NULL THEN payload END, '{_ITEMS_JSON}').data.node.items.nodes AS nodes
  FROM (SELECT *, {failure_reason_sql()} AS r FROM item_pages)),
good AS (SELECT * FROM pages WHERE fetch_id NOT IN (SELECT fetch_id FROM pages WHERE r IS NOT NULL)),
items AS (SELECT fetch_id, project_id, page_no, page_id, i, nodes[i] AS n
          FROM good, range(1, coalesce(len(nodes), 0) + 1) t(i))
SELECT fetch_id, project_id,
       row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, page_id, i) - 1 AS item_pos,
       CASE WHEN n.content.number IS NULL OR n.content.repository.name IS NULL THEN ''
            ELSE coalesce(n.content.repository.owner.login, '') END AS org,
       CASE WHEN n.content.number IS NULL THEN '' ELSE coalesce(n.content.repository.name, '') END AS repo,
       coalesce(n.content.number, 0) AS number,
       list_transform(list_filter(coalesce(n.fieldValues.nodes, []),
                                  lambda v: v.__typename = '{SINGLE_SELECT}'), lambda v: v.name) AS "values"
FROM items
WHERE n.content IS NOT NULL
"""

WHOLE_READS_SQL = f"""
SELECT project_id, fetch_id FROM item_pages GROUP BY project_id, fetch_id
HAVING count({failure_reason_sql()}) = 0
"""

# the read that counts for each board
NEWEST_READS_SQL = f"(SELECT max(fetch_id) FROM ({WHOLE_READS_SQL}) GROUP BY project_id)"

NEWEST_BOARD_ITEMS_SQL = f"SELECT * FROM ({BOARD_ITEMS_SQL}) WHERE fetch_id IN {NEWEST_READS_SQL}"
