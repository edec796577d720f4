"""One record per issue from all export documents ever written, and what was refused on the way.

A document counts when it names its writer; an entry counts when its id, title and state are usable.
What does not count is kept with the reasons, so that a document can be mended and merged again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import document_entries, parsed_documents, text_sql, vget
from .contracts import ISSUE_KEY_PATTERN, ISSUE_STATES, SNAPSHOT_VERSION

RUN_FIELDS = ("run_id", "run_attempt", "actor", "workflow", "ref", "sha")

ADMITTED, REFUSED_ENTRY, REFUSED_DOCUMENT = "admitted", "refused_entry", "refused_document"


def _writer(metadata: Column, role: str) -> Column:
    """The name of the program that wrote a document; null unless name and version are non-empty strings."""
    filled = F.lit(True)
    for field in ("name", "version"):
        value = vget(metadata, f"$.{role}.{field}", "variant")
        filled = filled & (F.schema_of_variant(value) == "STRING") & (vget(value, "$") != "")
    return F.when(filled, vget(metadata, f"$.{role}.name"))


def _reasons(**broken: Column) -> Column:
    """The names of the conditions that hold; a condition that is null does not."""
    return F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in broken.items()]), lambda name: name.isNotNull())


def _document_reasons(keyed: bool, generator: str | None) -> Column:
    writer = _writer(F.col("metadata"), "generator" if keyed else "producer")
    broken = {"no_writer": writer.isNull()}
    if keyed:
        broken["schema_version"] = ~vget(F.col("metadata"), "$.schema_version").eqNullSafe(F.lit(SNAPSHOT_VERSION))
    if generator is not None:
        broken["other_writer"] = writer != generator
    return _reasons(**broken)


def judge_archive(export_snapshots: DataFrame, generator: str | None = None) -> DataFrame:
    """Every entry of the admitted documents and every refused document, with ``outcome`` and ``reasons``.

    ``generator`` admits only documents that a program of this exact name wrote.  A document with both an
    ``issues`` object and an ``items`` array is judged once for each.  Refused documents have one row
    without an issue."""
    docs = parsed_documents(export_snapshots, "path", "written_at")
    run = F.struct(*[vget(F.col("metadata"), f"$.run.{field}").alias(field) for field in RUN_FIELDS])
    known = F.col("issues").isNotNull() | F.col("items").isNotNull()
    docs = docs.withColumns(
        {
            "run": run,
            "unreadable": _reasons(unparseable=~F.col("readable"), unknown_shape=F.col("readable") & ~known),
            "of_issues": F.when(F.col("issues").isNotNull(), _document_reasons(True, generator)),
            "of_items": F.when(F.col("items").isNotNull(), _document_reasons(False, generator)),
        }
    )
    kept = ("path", "written_at", "run")
    # the entries of a refused document are not looked at
    admitted = docs.withColumns({"issues": F.when(F.size("of_issues") == 0, F.col("issues")), "items": F.when(F.size("of_items") == 0, F.col("items"))})
    entries = document_entries(admitted, *kept).drop("schema_version", "generated_at")
    reasons = _reasons(
        issue_id=~F.coalesce(F.col("issue_id").rlike(ISSUE_KEY_PATTERN), F.lit(False)),
        title=F.col("title").isNull(),
        state=~F.coalesce(F.col("state").isin(*ISSUE_STATES), F.lit(False)),
    )
    judged = entries.withColumn("reasons", reasons).withColumn("outcome", F.when(F.size("reasons") == 0, ADMITTED).otherwise(REFUSED_ENTRY))
    refusals = F.filter(F.array("unreadable", "of_issues", "of_items"), lambda reasons: F.size(reasons) > 0)
    refused = docs.select("snapshot_id", *kept, F.explode(refusals).alias("reasons"), F.lit(REFUSED_DOCUMENT).alias("outcome"))
    return judged.unionByName(refused, allowMissingColumns=True)


def newest_records(admitted: DataFrame) -> DataFrame:
    """One row per issue id of ``judge_archive`` rows: its newest record with the run that wrote it, when
    it was first written, and in how many documents it stands."""
    newest = F.max_by(
        F.struct("repository_id", "title", "state", "snapshot_id", "written_at", "run"),
        F.struct("written_at", "snapshot_id", F.coalesce("item_pos", F.lit(-1))),
    )
    # one row per document first, so that the documents are counted without gathering them
    per_document = admitted.groupBy("issue_id", "snapshot_id").agg(newest.alias("record"))
    return (
        per_document.groupBy("issue_id")
        .agg(
            F.max_by("record", F.struct("record.written_at", "snapshot_id")).alias("record"),
            F.min("record.written_at").alias("first_written_at"),
            F.count("*").alias("documents"),
        )
        .select("issue_id", "record.*", "first_written_at", "documents")
    )


def merge_archive(export_snapshots: DataFrame, folder: str, generator: str | None = None) -> DataFrame:
    """``newest_records`` of all export documents; every document is parsed once.

    What was admitted and what was refused is written to ``folder`` (which must not exist) as Parquet,
    one subfolder per ``outcome``."""
    judge_archive(export_snapshots, generator).write.partitionBy("outcome").parquet(folder)
    return newest_records(read_outcome(export_snapshots, folder, ADMITTED))


def read_outcome(export_snapshots: DataFrame, folder: str, outcome: str) -> DataFrame:
    """The rows with one ``outcome`` that ``merge_archive`` wrote to ``folder``."""
    schema = judge_archive(export_snapshots).schema  # a folder without rows has none of its own
    return export_snapshots.sparkSession.read.schema(schema).parquet(folder).where(F.col("outcome") == outcome)


# -- reference SQL (DuckDB) ---------------------------------------------------------------


def _writer_sql(role: str) -> str:
    return " AND ".join(
        f"json_type(d, '$.metadata.{role}.{field}') = 'VARCHAR' AND (d ->> '$.metadata.{role}.{field}') <> ''" for field in ("name", "version")
    )


_RUN_SQL = "{" + ", ".join(f"'{field}': {text_sql('d', f'$.metadata.run.{field}')}" for field in RUN_FIELDS) + "}"

MERGED_ARCHIVE_SQL = f"""
WITH docs AS (
  SELECT snapshot_id, written_at, CAST(content AS JSON) AS d FROM export_snapshots
  WHERE coalesce(json_valid(content), false) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'OBJECT'),
entries AS (
  SELECT snapshot_id, written_at, {_RUN_SQL} AS run, -1 AS item_pos, e.key AS issue_id, e.value AS v
  FROM (SELECT *, unnest(map_entries(CAST(json_extract(d, '$.issues') AS MAP(VARCHAR, JSON)))) AS e FROM docs
        WHERE json_type(d, '$.issues') = 'OBJECT' AND {_writer_sql('generator')}
          AND {text_sql('d', '$.metadata.schema_version')} = '{SNAPSHOT_VERSION}')
  UNION ALL
  SELECT snapshot_id, written_at, {_RUN_SQL}, i - 1, {text_sql('l[i]', '$.id')}, l[i]
  FROM (SELECT *, CAST(json_extract(d, '$.items') AS JSON[]) AS l FROM docs
        WHERE json_type(d, '$.items') = 'ARRAY' AND {_writer_sql('producer')}), range(1, len(l) + 1) t(i)),
usable AS (
  SELECT snapshot_id, written_at, run, item_pos, issue_id,
         coalesce({text_sql('v', '$.repository_id')}, CASE WHEN item_pos >= 0 THEN split_part(issue_id, '#', 1) END) AS repository_id,
         {text_sql('v', '$.title')} AS title, {text_sql('v', '$.state')} AS state
  FROM entries WHERE regexp_matches(issue_id, '{ISSUE_KEY_PATTERN}'))
SELECT issue_id, repository_id, title, state, snapshot_id, written_at, run,
       min(written_at) OVER same AS first_written_at, (SELECT count(DISTINCT snapshot_id) FROM usable o
         WHERE o.issue_id = u.issue_id AND o.title IS NOT NULL AND o.state IN ('open', 'closed')) AS documents
FROM usable u WHERE title IS NOT NULL AND state IN ('open', 'closed')
WINDOW same AS (PARTITION BY issue_id)
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY written_at DESC, snapshot_id DESC, item_pos DESC) = 1
"""
