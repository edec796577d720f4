"""A keyed table kept as an append-only log of committed batches.

Each batch writes only the rows it changed, into a folder of its own attempt, and then a
small commit marker.  A batch that is written again after a restart adds another complete
attempt of the same rows; readers take every committed attempt and resolve each key to its
newest row, which a repeated attempt cannot change.  Nothing is ever deleted or rewritten in place, so a lost executor or a
killed job leaves at most an uncommitted attempt that readers ignore.

This is merge-on-read: writes cost what the batch changed, not what the table holds.
``compact`` folds the committed attempts into one copy that holds each key's newest row,
so readers stop listing and reducing batches that have been folded; the folded attempts
stay on storage, untouched, and the fold is recorded by a marker like a batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small

BATCH_COL = "_batch"


def _commit_dir(table_dir: str) -> str:
    return f"{table_dir}/_commits"


def markers(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(folder)
    except Exception as exc:  # no marker written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """(batch, attempt) of every committed attempt; empty when nothing was committed."""
    return markers(spark, _commit_dir(table_dir), "batch string, attempt string")


def _latest_compaction(spark: SparkSession, table_dir: str) -> tuple[str | None, DataFrame]:
    """The newest recorded compaction and the (batch, attempt) pairs it folded."""
    folds = markers(spark, f"{table_dir}/_compactions", "compaction string, batch string, attempt string")
    latest = folds.agg(F.max("compaction")).first()[0]
    if latest is None:
        return None, spark.createDataFrame([], "batch string, attempt string")
    return latest, folds.where(F.col("compaction") == latest).select("batch", "attempt")


def committed_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """Names of the committed batches (a bounded list: one entry per batch)."""
    return {r["batch"] for r in committed(spark, table_dir).select("batch").distinct().collect()}


def batch_name(value) -> str:
    """Folder-safe batch name; the prefix keeps partition discovery from retyping it."""
    return f"b-{value}"


def commit_batches(table_dir: str, rows: DataFrame, batches: list[str]) -> None:
    """Write ``rows`` (carrying their batch name in ``_batch``) as one new attempt of each of
    ``batches``, in one job, then mark every written batch committed.

    Batches without rows still get a marker, so a restart knows they were applied."""
    spark = rows.sparkSession
    attempt = f"a-{uuid.uuid4().hex}"
    (
        rows.withColumnRenamed(BATCH_COL, "batch")
        .withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .partitionBy("batch", "attempt")
        .parquet(f"{table_dir}/batches")
    )
    markers = spark.createDataFrame([(b, attempt) for b in batches], "batch string, attempt string")
    markers.coalesce(1).write.mode("errorifexists").json(f"{_commit_dir(table_dir)}/{attempt}")


def commit_batch(table_dir: str, batch: str, rows: DataFrame) -> None:
    """Write ``rows`` as one attempt of ``batch`` and then mark the attempt committed."""
    commit_batches(table_dir, rows.withColumn(BATCH_COL, F.lit(batch)), [batch])


def read_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows of every committed attempt, with the batch name in ``_batch``.

    Two attempts of one batch are either the same rows written twice or two parts of the
    batch; the per-key reduction that readers apply is idempotent, so both are kept."""
    compaction, folded = _latest_compaction(spark, table_dir)
    live = committed(spark, table_dir).distinct().join(folded, ["batch", "attempt"], "left_anti")
    parts = []
    if compaction is not None:
        parts.append(spark.read.schema(f"{schema}, {BATCH_COL} string").parquet(f"{table_dir}/compacted/{compaction}"))
    if live.limit(1).count() > 0:
        rows = spark.read.schema(f"{schema}, batch string, attempt string").parquet(f"{table_dir}/batches")
        rows = rows.withColumnRenamed("batch", BATCH_COL)
        markers = broadcast_if_small(live.withColumnRenamed("batch", BATCH_COL))
        parts.append(rows.join(markers, [BATCH_COL, "attempt"], "left_semi").drop("attempt"))
    if not parts:
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} string")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def live_attempts(spark: SparkSession, table_dir: str) -> int:
    """Committed attempts not yet folded by a compaction."""
    _, folded = _latest_compaction(spark, table_dir)
    return committed(spark, table_dir).distinct().join(folded, ["batch", "attempt"], "left_anti").count()


def compact(spark: SparkSession, table_dir: str, schema: str, key: list[str], order: Column | None = None) -> str | None:
    """Fold every committed attempt into one copy with each key's winning row under
    ``order`` (default: the newest batch) and record the fold.  Returns its name."""
    compaction, folded = _latest_compaction(spark, table_dir)
    live = committed(spark, table_dir).distinct().join(folded, ["batch", "attempt"], "left_anti")
    if live.limit(1).count() == 0:
        return compaction
    rows = read_rows(spark, table_dir, schema)
    winners = latest_per_key(rows, key, F.col(BATCH_COL) if order is None else order)
    name = f"c-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    winners.write.mode("errorifexists").parquet(f"{table_dir}/compacted/{name}")
    record = folded.unionByName(live).distinct().select(F.lit(name).alias("compaction"), "batch", "attempt")
    record.coalesce(1).write.mode("errorifexists").json(f"{table_dir}/_compactions/{name}")
    return name


def latest_per_key(rows: DataFrame, key: list[str], order: Column) -> DataFrame:
    """One row per key: the row that is greatest under ``order`` (a grouped max_by, so the
    map side keeps one candidate per key before the shuffle)."""
    cols = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(*key, "_r.*")
