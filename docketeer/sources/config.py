"""Run configurations: the raw JSON list of repositories a harvest should read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import parse_json

ORG_KEY = "organization-name"
REPO_KEY = "repository-name"
FILTER_KEY = "projects-title-filter"

ENTRY_COLUMNS = ["config_id", "entry_pos", "status", "org", "repo", "title_filter"]


def _field(entry, key: str):
    return F.try_variant_get(entry, f"$['{key}']", "variant")


def _kind(value):
    """Variant type name: OBJECT..., ARRAY..., STRING, VOID for JSON null, null when absent."""
    return F.schema_of_variant(value)


def config_entries(repositories_json):
    """The configuration text as an array of JSON values, null unless it is a JSON array."""
    return F.try_variant_get(parse_json(repositories_json), "$", "array<variant>")


def readable_config(repositories_json):
    """Whether the configuration text is a JSON array."""
    return config_entries(repositories_json).isNotNull()


def parse_scope_config(scope_configs: DataFrame) -> DataFrame:
    """One row per configuration and array element, with status 'ok' or 'rejected'; a text
    that is not a JSON array gives one 'bad_config' row with a null entry_pos.

    An entry is 'ok' when it is an object with string organization and repository names and
    a title filter that is an array, null or absent (absent and null mean []; a filter of
    any other type is null and rejects the entry).  Names are kept exactly as written; a
    repository listed twice gives two rows.
    """
    parsed = scope_configs.select(
        "config_id",
        config_entries(F.col("repositories_json")).alias("entries"),
    )
    bad = parsed.where(F.col("entries").isNull()).select(
        "config_id",
        F.lit(None).cast("int").alias("entry_pos"),
        F.lit("bad_config").alias("status"),
        F.lit(None).cast("string").alias("org"),
        F.lit(None).cast("string").alias("repo"),
        F.lit(None).cast("array<string>").alias("title_filter"),
    )
    exploded = parsed.select("config_id", F.posexplode("entries").alias("entry_pos", "entry"))
    org, repo, flt = _field(F.col("entry"), ORG_KEY), _field(F.col("entry"), REPO_KEY), _field(F.col("entry"), FILTER_KEY)
    flt_kind = _kind(flt)
    filter_ok = flt.isNull() | (flt_kind == "VOID") | flt_kind.startswith("ARRAY")
    is_ok = (
        _kind(F.col("entry")).startswith("OBJECT")
        & (_kind(org) == "STRING")
        & (_kind(repo) == "STRING")
        & filter_ok
    )
    title_filter = F.when(flt_kind.startswith("ARRAY"), F.try_variant_get(flt, "$", "array<string>")).when(
        filter_ok, F.array().cast("array<string>")
    )
    entries = exploded.select(
        "config_id",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.when(is_ok, "ok").otherwise("rejected").alias("status"),
        F.when(is_ok, F.variant_get(org, "$", "string")).alias("org"),
        F.when(is_ok, F.variant_get(repo, "$", "string")).alias("repo"),
        title_filter.alias("title_filter"),
    )
    return entries.unionByName(bad)


def usable_entries(parsed: DataFrame) -> DataFrame:
    """The 'ok' rows of ``parse_scope_config``."""
    return parsed.where(F.col("status") == "ok")


def rejected_entries(parsed: DataFrame) -> DataFrame:
    """The rejected entries and unreadable configurations of ``parse_scope_config``, the
    separate output a harvest reports instead of reading them."""
    return parsed.where(F.col("status") != "ok")


def configured_entries(scope_configs: DataFrame, config_id: int) -> DataFrame:
    """The 'ok' entries of one configuration: entry_pos, org, repo, title_filter.

    One configuration's entries come from a single JSON text, so this frame is small by
    construction and safe to broadcast."""
    one = scope_configs.where(F.col("config_id") == F.lit(config_id))
    return (
        parse_scope_config(one)
        .where(F.col("status") == "ok")
        .select("entry_pos", "org", "repo", "title_filter")
    )


def mining_enabled(scope_configs: DataFrame, config_id: int) -> DataFrame:
    """One row (config_id, mine_projects) for the chosen configuration."""
    return scope_configs.where(F.col("config_id") == F.lit(config_id)).select("config_id", "mine_projects")


# -- reference SQL (DuckDB) ---------------------------------------------------------------

_ENTRY_KIND = "json_type(e)"
_ORG_KIND = "json_type(e, '$.\"organization-name\"')"
_REPO_KIND = "json_type(e, '$.\"repository-name\"')"
_FILTER_KIND = "json_type(e, '$.\"projects-title-filter\"')"
_OK = f"({_ENTRY_KIND} = 'OBJECT' AND {_ORG_KIND} = 'VARCHAR' AND {_REPO_KIND} = 'VARCHAR' AND coalesce({_FILTER_KIND}, 'NULL') IN ('NULL', 'ARRAY'))"

PARSED_CONFIG_SQL = f"""
WITH docs AS (
  SELECT config_id, CASE WHEN r THEN repositories_json END AS j, r AS readable
  FROM (SELECT config_id, repositories_json,
               coalesce(CASE WHEN json_valid(repositories_json) THEN json_type(repositories_json) = 'ARRAY' END, false) AS r
        FROM scope_configs)),
entries AS (
  SELECT config_id, CAST(i - 1 AS INTEGER) AS entry_pos, json_extract(j, '$[' || (i - 1) || ']') AS e
  FROM docs, range(1, CAST(coalesce(json_array_length(j), 0) AS BIGINT) + 1) t(i))
SELECT config_id, entry_pos,
       CASE WHEN {_OK} THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN {_OK} THEN e ->> '$.\"organization-name\"' END AS org,
       CASE WHEN {_OK} THEN e ->> '$.\"repository-name\"' END AS repo,
       CASE WHEN coalesce({_FILTER_KIND}, 'NULL') = 'NULL' THEN CAST([] AS VARCHAR[])
            WHEN {_FILTER_KIND} = 'ARRAY' THEN CAST(json_extract(e, '$.\"projects-title-filter\"') AS VARCHAR[])
       END AS title_filter
FROM entries
UNION ALL
SELECT config_id, NULL, 'bad_config', NULL, NULL, NULL FROM docs WHERE NOT readable
"""

OK_ENTRIES_SQL = f"(SELECT * FROM ({PARSED_CONFIG_SQL}) WHERE status = 'ok')"
