"""Catalog responses: repository lookups, board lists and board field definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import is_json

SINGLE_SELECT = "ProjectV2ItemFieldSingleSelectValue"


def failure_reason(http_status: Column, payload: Column) -> Column:
    """Why a landed response cannot be used, or null when it can.

    'http' for a status other than 200, 'empty' for no payload, 'unparseable' for text that
    is not JSON, and 'errors' when the top-level object has an errors key, even beside data.
    """
    keys = F.json_object_keys(payload)
    return (
        F.when(http_status != 200, "http")
        .when(payload.isNull(), "empty")
        .when(~is_json(payload), "unparseable")
        .when(F.coalesce(F.array_contains(keys, "errors"), F.lit(False)), "errors")
    )


def triage_responses(catalog_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Every catalog and item response with its usability and failure reason."""

    def triage(df: DataFrame, source: str) -> DataFrame:
        reason = failure_reason(F.col("http_status"), F.col("payload"))
        return df.select(
            F.lit(source).alias("source"),
            "page_id",
            reason.isNull().alias("usable"),
            reason.alias("reason"),
        )

    return triage(catalog_pages, "catalog").unionByName(triage(item_pages, "items"))


def usable(df: DataFrame) -> DataFrame:
    """Rows of a response table that ``failure_reason`` accepts."""
    return df.where(failure_reason(F.col("http_status"), F.col("payload")).isNull())


BOARDS_SCHEMA = (
    "struct<data:struct<repository:struct<projectsV2:struct<nodes:"
    "array<struct<id:string,number:int,title:string>>>>>>"
)

FIELDS_SCHEMA = (
    "struct<data:struct<repository:struct<projectV2:struct<fields:struct<nodes:"
    "array<struct<name:string,options:array<struct<name:string>>>>>>>>>"
)


def scan_repository_boards(catalog_pages: DataFrame) -> DataFrame:
    """Boards linked to each repository, one row per node of a usable board-list response."""
    pages = usable(catalog_pages.where(F.col("kind") == "projects"))
    nodes = F.from_json("payload", BOARDS_SCHEMA)["data"]["repository"]["projectsV2"]["nodes"]
    return pages.select("org", "repo", F.posexplode(nodes).alias("board_pos", "node")).select(
        "org",
        "repo",
        F.col("board_pos").cast("int").alias("board_pos"),
        F.col("node.id").alias("project_id"),
        F.col("node.number").alias("project_number"),
        F.col("node.title").alias("project_title"),
    )


def board_field_options(catalog_pages: DataFrame) -> DataFrame:
    """Per board, field name -> option names, from its newest usable field response.

    Nodes without a name or options are skipped and a repeated field name keeps its last
    occurrence; a response of another structure gives an empty map.
    """
    pages = usable(catalog_pages.where(F.col("kind") == "fields"))
    newest = pages.groupBy("project_id").agg(F.max_by("payload", "page_id").alias("payload"))
    nodes = F.from_json("payload", FIELDS_SCHEMA)["data"]["repository"]["projectV2"]["fields"]["nodes"]
    named = F.filter(nodes, lambda n: n["name"].isNotNull() & n["options"].isNotNull())
    with_nodes = newest.select("project_id", named.alias("nodes"))
    names = F.transform("nodes", lambda n: n["name"])
    # keep node i only when no later node has the same name
    last_only = F.filter(
        "nodes",
        lambda n, i: (F.size(names) - F.array_position(F.reverse(names), n["name"])) == i,
    )
    return with_nodes.select(
        "project_id",
        F.coalesce(F.map_from_entries(
            F.transform(
                last_only,
                lambda n: F.struct(n["name"].alias("key"), F.transform(n["options"], lambda o: o["name"]).alias("value")),
            )
        ), F.create_map().cast("map<string,array<string>>")).alias("options"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------


def failure_reason_sql(status: str = "http_status", payload: str = "payload") -> str:
    """DuckDB text of ``failure_reason``."""
    return (
        f"CASE WHEN {status} <> 200 THEN 'http' WHEN {payload} IS NULL THEN 'empty' "
        f"WHEN NOT json_valid({payload}) THEN 'unparseable' "
        f"WHEN json_type({payload}) = 'OBJECT' AND list_contains(json_keys({payload}), 'errors') THEN 'errors' END"
    )


RESPONSE_TRIAGE_SQL = f"""
SELECT 'catalog' AS source, page_id, r IS NULL AS usable, r AS reason
FROM (SELECT page_id, {failure_reason_sql()} AS r FROM catalog_pages)
UNION ALL
SELECT 'items' AS source, page_id, r IS NULL AS usable, r AS reason
FROM (SELECT page_id, {failure_reason_sql()} AS r FROM item_pages)
"""

REPOSITORY_BOARDS_SQL = f"""
SELECT org, repo, CAST(i - 1 AS INTEGER) AS board_pos,
       nodes[i].id AS project_id, nodes[i].number AS project_number, nodes[i].title AS project_title
FROM (
  SELECT org, repo,
         from_json(payload, '{{"data":{{"repository":{{"projectsV2":{{"nodes":[{{"id":"VARCHAR","number":"INTEGER","title":"VARCHAR"}}]}}}}}}}}')
           .data.repository.projectsV2.nodes AS nodes
  FROM catalog_pages
  WHERE kind = 'projects' AND ({failure_reason_sql()}) IS NULL
) b, range(1, len(b.nodes) + 1) t(i)
WHERE b.nodes IS NOT NULL
"""

_FIELDS_JSON = (
    '{"data":{"repository":{"projectV2":{"fields":{"nodes":[{"name":"VARCHAR","options":[{"name":"VARCHAR"}]}]}}}}}'
)

FIELD_OPTIONS_SQL = f"""
WITH newest AS (
  SELECT project_id, arg_max(payload, page_id) AS payload
  FROM catalog_pages WHERE kind = 'fields' AND ({failure_reason_sql()}) IS NULL
  GROUP BY project_id),
nodes AS (SELECT project_id, from_json(payload, '{_FIELDS_JSON}').data.repository.projectV2.fields.nodes AS nodes
          FROM newest),
fields AS (SELECT project_id, nodes[i].name AS name, i, list_transform(nodes[i].options, lambda o: o.name) AS opts
           FROM nodes, range(1, coalesce(len(nodes), 0) + 1) t(i)
           WHERE nodes[i].name IS NOT NULL AND nodes[i].options IS NOT NULL),
last AS (SELECT project_id, name, arg_max(opts, i) AS opts FROM fields GROUP BY project_id, name)
SELECT n.project_id,
       coalesce(map_from_entries(list({{'k': l.name, 'v': l.opts}}) FILTER (WHERE l.name IS NOT NULL)),
                MAP {{}}::MAP(VARCHAR, VARCHAR[])) AS options
FROM nodes n LEFT JOIN last l ON l.project_id IS NOT DISTINCT FROM n.project_id
GROUP BY n.project_id
"""
