"""Earlier export documents, of either shape, as rows of issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import is_json

# Every entry is a value of its own, so only a single entry is bound by the size of a variant.
DOCUMENT = "metadata variant, issues map<string,variant>, items array<variant>, warnings array<variant>"

_ENTRIES = "array<struct<issue_id:string,item_pos:int,entry:variant>>"


def parsed_documents(export_snapshots: DataFrame, *keep: str) -> DataFrame:
    """snapshot_id, the columns ``keep`` and the parts of each document, however long it is.

    ``readable`` says whether the content is JSON; ``names`` are an object's keys (null for any other
    value); ``metadata``, ``issues``, ``items`` and ``warnings`` are null when missing or of another type.
    A repeated key keeps its last value."""
    texts = export_snapshots.select("snapshot_id", *keep, "content").withColumn("readable", F.coalesce(is_json(F.col("content")), F.lit(False)))
    texts = texts.withColumn("names", F.json_object_keys(F.when(F.col("readable"), F.col("content"))))
    parts = texts.withColumn("doc", F.from_json(F.when(F.col("names").isNotNull(), F.col("content")), DOCUMENT))
    return parts.select(
        "snapshot_id", *keep, "readable", "names", "doc.metadata", F.map_from_entries(F.map_entries("doc.issues")).alias("issues"), "doc.items", "doc.warnings"
    )


def vget(value: Column, path: str, kind: str = "string") -> Column:
    """A value at a JSON path of a variant, cast to ``kind`` (null on failure)."""
    return F.try_variant_get(value, path, kind)


def document_entries(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per issue of ``parsed_documents``: each key of an ``issues`` object, or each element of an
    ``items`` array (with its 0-based item_pos), and the columns ``keep``."""
    keyed = F.transform(F.map_entries("issues"), lambda e: F.struct(e["key"], F.lit(None).cast("int"), e["value"]))
    listed = F.transform("items", lambda e, pos: F.struct(vget(e, "$.id"), pos, e))
    both = F.concat(*[F.coalesce(part.cast(_ENTRIES), F.array().cast(_ENTRIES)) for part in (keyed, listed)])
    generated = F.coalesce(vget(F.col("metadata"), "$.generated_at"), vget(F.col("metadata"), "$.original_metadata.generated_at"))
    version = vget(F.col("metadata"), "$.schema_version")
    rows = documents.select("snapshot_id", *keep, version.alias("version"), generated.alias("generated_at"), F.explode(both).alias("e"))
    of_item = F.col("e.item_pos").isNotNull()
    in_id = F.when(of_item & F.col("e.issue_id").contains("#"), F.substring_index("e.issue_id", "#", 1))
    return rows.select(
        "snapshot_id",
        "e.issue_id",
        "e.item_pos",
        F.coalesce(vget(F.col("e.entry"), "$.repository_id"), in_id).alias("repository_id"),
        vget(F.col("e.entry"), "$.title").alias("title"),
        vget(F.col("e.entry"), "$.state").alias("state"),
        F.when(~of_item, F.col("version")).alias("schema_version"),
        "generated_at",
        *keep,
    )


def read_export_snapshots(export_snapshots: DataFrame) -> DataFrame:
    """One row per issue of every readable document, of either shape."""
    return document_entries(parsed_documents(export_snapshots))


# -- reference SQL (DuckDB) ---------------------------------------------------------------


def text_sql(doc: str, path: str) -> str:
    """A JSON value as text: strings as they are, numbers and booleans as written, and null
    for objects, arrays, JSON null or a missing path."""
    kind = f"json_type({doc}, '{path}')"
    return f"CASE WHEN {kind} IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE {doc} ->> '{path}' END"


_DOCS_SQL = """(
SELECT snapshot_id, CAST(content AS JSON) AS d
FROM export_snapshots
WHERE coalesce(json_valid(content), false) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'OBJECT')"""

EXPORTED_ISSUES_SQL = f"""
WITH docs AS (
  SELECT snapshot_id, d,
         coalesce({text_sql('d', '$.metadata.generated_at')}, {text_sql('d', '$.metadata.original_metadata.generated_at')}) AS generated_at
  FROM {_DOCS_SQL}),
keyed AS (
  SELECT snapshot_id, generated_at, {text_sql('d', '$.metadata.schema_version')} AS schema_version,
         unnest(map_entries(CAST(json_extract(d, '$.issues') AS MAP(VARCHAR, JSON)))) AS e
  FROM docs WHERE json_type(d, '$.issues') = 'OBJECT'),
items AS (
  SELECT snapshot_id, generated_at, CAST(json_extract(d, '$.items') AS JSON[]) AS l
  FROM docs WHERE json_type(d, '$.items') = 'ARRAY')
SELECT snapshot_id, e.key AS issue_id, CAST(NULL AS INTEGER) AS item_pos,
       {text_sql('e.value', '$.repository_id')} AS repository_id, {text_sql('e.value', '$.title')} AS title,
       {text_sql('e.value', '$.state')} AS state, schema_version, generated_at
FROM keyed
UNION ALL
SELECT snapshot_id, {text_sql('l[i]', '$.id')} AS issue_id, CAST(i - 1 AS INTEGER) AS item_pos,
       coalesce({text_sql('l[i]', '$.repository_id')},
                CASE WHEN contains({text_sql('l[i]', '$.id')}, '#') THEN split_part({text_sql('l[i]', '$.id')}, '#', 1) END)
         AS repository_id,
       {text_sql('l[i]', '$.title')} AS title, {text_sql('l[i]', '$.state')} AS state,
       CAST(NULL AS VARCHAR) AS schema_version, generated_at
FROM items, range(1, len(l) + 1) t(i)
"""
