"""Paged API responses landed in a table that a stopped harvest continues from.

The pages are fetched in passes of a bounded number of pages a target, and each pass is committed as a
whole.  Where a target stands is read from its last landed page, so nothing else has to be kept: after a
stop, or on a new cluster, the same call fetches only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.api_pages import PAGES_SCHEMA, follow_cursors
from . import keyed_log

TARGET = ["kind", "target", "read_id"]
PAGE = [*TARGET, "page_no"]


def landed_pages(spark, folder: str) -> DataFrame:
    """Every page landed in ``folder`` once: a page that failed and was fetched again counts as fetched last."""
    rows = keyed_log.read_rows(spark, folder, PAGES_SCHEMA)
    again = rows.groupBy(*PAGE).agg(F.max(keyed_log.BATCH_COL).alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    newest = F.col("newest").isNull() | (F.col("newest") == F.col(keyed_log.BATCH_COL))
    return rows.join(again, PAGE, "left").where(newest).drop("newest", keyed_log.BATCH_COL)


def unfinished(targets: DataFrame, landed: DataFrame, retry: bool) -> DataFrame:
    """The targets with pages left to fetch, and where to go on: after the last landed page, or with
    ``retry`` at that page if it failed."""
    failed = (F.col("http_status") != 200) | F.col("payload").isNull()
    last = F.max_by(F.struct("page_no", "cursor", "next_cursor", failed.alias("failed")), "page_no").alias("last")
    reached = landed.groupBy(*TARGET).agg(last, F.collect_set("cursor").alias("seen"))
    again = F.col("last.failed") & F.lit(retry)
    return (
        targets.select("kind", "target", F.col("read_id").cast("long")).distinct().join(reached, TARGET, "left")
        .where(F.col("last").isNull() | F.col("last.next_cursor").isNotNull() | again)
        .select(
            *TARGET,
            "seen",
            F.when(again, F.col("last.page_no") - 1).otherwise(F.col("last.page_no")).alias("page_no"),
            F.when(again, F.col("last.cursor")).otherwise(F.col("last.next_cursor")).alias("cursor"),
        )
    )


def harvest_pages(targets: DataFrame, transport, folder: str, pages: int = 100, partitions: int | None = None) -> DataFrame:
    """Fetch every target (kind, target, read_id) to its end, land the pages in ``folder`` and return them.

    A call continues what earlier calls with this folder landed and tries each page that failed in them
    once more.  A stop loses at most the pass under way, ``pages`` pages of each target.  One harvest at a
    time may write to a folder."""
    spark = targets.sparkSession
    done = len(keyed_log.committed_batches(spark, folder))
    retry = True
    while True:
        left = unfinished(targets, landed_pages(spark, folder), retry)
        if left.isEmpty():
            return landed_pages(spark, folder)
        keyed_log.commit_batch(folder, keyed_log.batch_name(f"{done:010d}"), follow_cursors(left, transport, partitions, pages))
        done, retry = done + 1, False
