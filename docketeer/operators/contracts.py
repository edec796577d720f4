"""Checks of export documents against their published shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import parsed_documents, text_sql, vget
from .issues import ISSUE_TYPES

SNAPSHOT_VERSION = "1.0"
ISSUE_STATES = ("open", "closed")
REQUIRED_ISSUE_FIELDS = ("type", "repository_id", "title", "issue_number", "state")
ISSUE_KEY_PATTERN = r"^[^/]+/[^/#]+#[0-9]+$"


def _present(value: Column, path: str) -> Column:
    v = vget(value, path, "variant")
    return v.isNotNull() & (F.schema_of_variant(v) != "VOID")


def check_issue_snapshots(export_snapshots: DataFrame) -> DataFrame:
    """One row per rule a keyed export document fails (documents that pass give none)."""
    keyed = parsed_documents(export_snapshots).where(~F.col("readable") | F.col("issues").isNotNull())
    entries = F.map_values("issues")
    keys = F.map_keys("issues")
    meta_ok = F.coalesce(F.schema_of_variant("metadata").startswith("OBJECT"), F.lit(False))
    for field in ("generated_at", "schema_version", "generator"):
        meta_ok = meta_ok & _present(F.col("metadata"), f"$.{field}")
    required_ok = F.forall(entries, _all_present)
    type_ok = F.forall(entries, lambda e: F.coalesce(vget(e, "$.type").isin(*ISSUE_TYPES), F.lit(False)))
    state_ok = F.forall(entries, lambda e: F.coalesce(vget(e, "$.state").isin(*ISSUE_STATES), F.lit(False)))
    key_ok = F.forall(keys, lambda k: k.rlike(ISSUE_KEY_PATTERN))
    version = vget(F.col("metadata"), "$.schema_version")
    rules = F.when(
        ~F.col("readable"), F.array(F.lit("unparseable"))
    ).otherwise(
        F.filter(
            F.array(
                F.when(~meta_ok, F.lit("metadata_missing")),
                F.when(~F.coalesce(version == SNAPSHOT_VERSION, F.lit(False)), F.lit("schema_version")),
                F.when(F.size("issues") == 0, F.lit("no_issues")),
                F.when(~required_ok, F.lit("required_fields")),
                F.when(~type_ok, F.lit("type_value")),
                F.when(~state_ok, F.lit("state_value")),
                F.when(~key_ok, F.lit("key_format")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return keyed.select("snapshot_id", F.explode(rules).alias("rule"))


def _all_present(entry: Column) -> Column:
    ok = F.lit(True)
    for field in REQUIRED_ISSUE_FIELDS:
        ok = ok & _present(entry, f"$.{field}")
    return ok


# The published v1.0.0 items contract: (path relative to its object, requirement).
# Requirements: "string" required and non-null; "string?" required, may be null;
# "string??" optional and nullable; likewise for arrays and objects.
ITEM_FIELDS = (
    ("id", "string"),
    ("title", "string"),
    ("state", "string"),
    ("tags", "array<string>"),
    ("url", "string"),
    ("timestamps", "object"),
    ("timestamps.created", "string"),
    ("timestamps.updated", "string"),
    ("description", "string??"),
    ("business_value", "array<string>??"),
    ("preconditions", "array<string>??"),
    ("acceptance_criteria", "array??"),
)
CRITERION_FIELDS = (("id", "string"), ("state", "string"), ("version", "string"), ("description", "string"))
DOCUMENT_LISTS = ("items", "warnings")  # arrays that every document has
METADATA_FIELDS = (
    ("metadata", "object"),
    ("metadata.producer", "object"),
    ("metadata.producer.name", "string"),
    ("metadata.producer.version", "string"),
    ("metadata.producer.build", "string?"),
    ("metadata.run", "object"),
    ("metadata.run.run_id", "string?"),
    ("metadata.run.run_attempt", "string?"),
    ("metadata.run.actor", "string?"),
    ("metadata.run.workflow", "string?"),
    ("metadata.run.ref", "string?"),
    ("metadata.run.sha", "string?"),
    ("metadata.source", "object"),
    ("metadata.source.systems", "array<string>"),
    ("metadata.source.repositories", "array<string>"),
    ("metadata.source.organization", "string?"),
    ("metadata.source.enterprise", "string?"),
    ("metadata.original_metadata", "object"),
)
WARNING_FIELDS = (("code", "string"), ("message", "string"), ("context", "string??"))


def _satisfies(v: Column, requirement: str) -> Column:
    kind = F.schema_of_variant(v)
    base = requirement.rstrip("?")
    optional = requirement.endswith("??")
    nullable = requirement.endswith("?")
    if base == "string":
        typed = kind == "STRING"
    elif base == "object":
        typed = kind.startswith("OBJECT")
    elif base == "array":
        typed = kind.startswith("ARRAY")
    else:
        typed = kind.startswith("ARRAY") & F.forall(
            vget(v, "$", "array<variant>"), lambda e: F.schema_of_variant(e) == "STRING"
        )
    ok = F.coalesce(typed, F.lit(False))
    if nullable:
        ok = ok | F.coalesce(kind == "VOID", F.lit(False))
    if optional:
        ok = ok | v.isNull()
    return ok


def _violation(path: Column, requirement: str) -> Column:
    return F.struct(path.alias("path"), F.lit(requirement).alias("rule"))


def _violations(value: Column, prefix: Column, fields, name: str = "") -> Column:
    """Requirements that ``value`` breaks; paths that start with ``name`` start at the value itself."""
    at = lambda path: vget(value, "$" + (path.removeprefix(name) if name else f".{path}"), "variant")
    broken = [F.when(~_satisfies(at(path), req), _violation(F.concat(prefix, F.lit(path)), req)) for path, req in fields]
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


def validate_items_contract(export_snapshots: DataFrame) -> DataFrame:
    """Every violation of the v1.0.0 items contract by items-shaped documents, as
    (snapshot_id, path, rule).  Documents with an ``issues`` object are the other shape and
    are not checked here; unparseable text gives one 'unparseable' row."""
    docs = parsed_documents(export_snapshots).where(~F.coalesce(F.array_contains("names", "issues"), F.lit(False)))
    bad = docs.where(~F.col("readable")).select(
        "snapshot_id", F.lit("").alias("path"), F.lit("unparseable").alias("rule")
    )
    ok_docs = docs.where("readable")
    lists = [F.when(F.col(name).isNull(), _violation(F.lit(name), "array")) for name in DOCUMENT_LISTS]
    of_document = F.concat(
        F.filter(F.array(*lists), lambda x: x.isNotNull()), _violations(F.col("metadata"), F.lit(""), METADATA_FIELDS, "metadata")
    )
    top = ok_docs.select("snapshot_id", F.explode(of_document).alias("v"))
    items = ok_docs.select("snapshot_id", F.posexplode("items").alias("i", "item"))
    item_prefix = F.concat(F.lit("items["), F.col("i").cast("string"), F.lit("]."))
    per_item = items.select("snapshot_id", F.explode(_violations(F.col("item"), item_prefix, ITEM_FIELDS)).alias("v"))
    crits = items.select(
        "snapshot_id",
        "i",
        F.posexplode(vget(F.col("item"), "$.acceptance_criteria", "array<variant>")).alias("j", "c"),
    )
    crit_prefix = F.concat(
        F.lit("items["), F.col("i").cast("string"), F.lit("].acceptance_criteria["), F.col("j").cast("string"), F.lit("].")
    )
    per_crit = crits.select("snapshot_id", F.explode(_violations(F.col("c"), crit_prefix, CRITERION_FIELDS)).alias("v"))
    warns = ok_docs.select("snapshot_id", F.posexplode("warnings").alias("i", "w"))
    warn_prefix = F.concat(F.lit("warnings["), F.col("i").cast("string"), F.lit("]."))
    per_warn = warns.select("snapshot_id", F.explode(_violations(F.col("w"), warn_prefix, WARNING_FIELDS)).alias("v"))
    found = top.unionByName(per_item).unionByName(per_crit).unionByName(per_warn)
    return found.select("snapshot_id", F.col("v.path").alias("path"), F.col("v.rule").alias("rule")).unionByName(bad)


# -- reference SQL (DuckDB) ---------------------------------------------------------------


def _present_sql(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}'), 'NULL') <> 'NULL'"


_SNAPSHOT_TYPES_SQL = "[" + ", ".join(f"'{t}'" for t in ISSUE_TYPES) + "]"

SNAPSHOT_CHECKS_SQL = f"""
WITH raw AS (SELECT snapshot_id, content, coalesce(json_valid(content), false) AS ok FROM export_snapshots),
docs AS (SELECT snapshot_id, CAST(content AS JSON) AS d FROM raw
         WHERE ok AND json_type(CASE WHEN ok THEN content END) = 'OBJECT'
           AND json_type(CASE WHEN ok THEN content END, '$.issues') = 'OBJECT'),
entries AS (SELECT snapshot_id, unnest(map_entries(CAST(json_extract(d, '$.issues') AS MAP(VARCHAR, JSON)))) AS e
            FROM docs)
SELECT DISTINCT snapshot_id, rule FROM (
  SELECT snapshot_id, 'unparseable' AS rule FROM raw WHERE NOT ok
  UNION ALL
  SELECT snapshot_id, 'metadata_missing' FROM docs
  WHERE coalesce(json_type(d, '$.metadata'), '') <> 'OBJECT'
     OR NOT ({_present_sql('d', '$.metadata.generated_at')} AND {_present_sql('d', '$.metadata.schema_version')}
             AND {_present_sql('d', '$.metadata.generator')})
  UNION ALL
  SELECT snapshot_id, 'schema_version' FROM docs
  WHERE ({text_sql('d', '$.metadata.schema_version')}) IS DISTINCT FROM '{SNAPSHOT_VERSION}'
  UNION ALL
  SELECT snapshot_id, 'no_issues' FROM docs WHERE len(json_keys(d, '$.issues')) = 0
  UNION ALL
  SELECT snapshot_id, 'required_fields' FROM entries
  WHERE NOT ({" AND ".join(_present_sql("e.value", f"$.{f}") for f in REQUIRED_ISSUE_FIELDS)})
  UNION ALL
  SELECT snapshot_id, 'type_value' FROM entries
  WHERE NOT coalesce(list_contains({_SNAPSHOT_TYPES_SQL}, {text_sql('e.value', '$.type')}), false)
  UNION ALL
  SELECT snapshot_id, 'state_value' FROM entries
  WHERE NOT coalesce({text_sql('e.value', '$.state')} IN ('open', 'closed'), false)
  UNION ALL
  SELECT snapshot_id, 'key_format' FROM entries WHERE NOT regexp_matches(e.key, '{ISSUE_KEY_PATTERN}'))
"""
