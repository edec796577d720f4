"""Continuously maintained tables over the landing feeds, with Structured Streaming.

Each job reads one landing table as a file stream and hands every micro-batch to a keyed log
table (``keyed_log``): new events as they are, or the changed keys of an aggregate, whose state
lives in the stream's checkpoint with the row ids seen.  A restart resumes from the checkpoint:
a batch that was not committed is run again with the same input, and its rows land as one
more complete attempt that readers treat as the same batch, so nothing is lost or doubled.

No watermark is used: the contracts count every late row, so a row arriving at any time
updates its key.  Deduplication state therefore holds every row id seen; it is spread over
the shuffle partitions by id and belongs in a RocksDB state store at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import render
from ..operators.audit import EVENT_LIST, normalize_audit_events
from ..session import job_dir, prepare_session
from ..sources.listings import KEY
from ..tables import LANDING_TABLES, is_directory, table_path
from . import keyed_log


# Landed data that a micro-batch takes on; at least one file.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, root: str, table: str, batch_bytes: int | None = None) -> DataFrame:
    """A landing table of ``root`` as a file stream in micro-batches of about ``batch_bytes``."""
    prepare_session(spark)
    if table not in LANDING_TABLES:
        raise ValueError(f"not a landing table: {table}")
    path = table_path(root, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


# Committed micro-batches after which a job folds its table (see ``keyed_log.compact``).
COMPACT_EVERY = 64


def run_to_log(
    stream: DataFrame, state_dir: str, schema: str, key: list[str], output_mode: str = "update"
) -> None:
    """Run ``stream`` over everything available now, committing each micro-batch's rows to
    the keyed log at ``state_dir/table`` and folding the log every ``COMPACT_EVERY``
    batches; the checkpoint lives at ``state_dir/checkpoint``."""
    table_dir = f"{state_dir}/table"

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_log.commit_batch(table_dir, keyed_log.batch_name(f"{batch_id:012d}"), batch)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            keyed_log.compact(batch.sparkSession, table_dir, schema, key)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _newest_batch(rows: DataFrame, key: list[str]) -> DataFrame:
    return keyed_log.latest_per_key(rows, key, F.col(keyed_log.BATCH_COL)).drop(keyed_log.BATCH_COL)


def _read_table(spark: SparkSession, state_dir: str, schema: str, key: list[str]) -> DataFrame:
    return _newest_batch(keyed_log.read_rows(spark, f"{state_dir}/table", schema), key)


# -- latest version of each issue ------------------------------------------------------

LATEST_SCHEMA = (
    "org string, repo string, number bigint, state string, title string, updated_at timestamp, "
    "listing_id bigint, version_count bigint"
)


def version_order(updated_at: Column, fetched_at: Column, listing_id: Column) -> Column:
    """Greatest updated_at, then greatest fetched_at, then smallest listing_id."""
    return F.struct(updated_at.alias("u"), fetched_at.alias("f"), (-listing_id).alias("l"))


def latest_versions(listings: DataFrame) -> DataFrame:
    """Per issue key: the newest version and the count of distinct listing rows.  Works on
    a stream or a table; on a stream its state is the running max and count per key."""
    distinct_rows = listings.dropDuplicates(["listing_id"])
    best = F.max_by(
        F.struct("state", "title", "updated_at", "listing_id"),
        version_order(F.col("updated_at"), F.col("fetched_at"), F.col("listing_id")),
    )
    return distinct_rows.groupBy(*KEY).agg(best.alias("v"), F.count("*").alias("version_count")).select(
        *KEY, "v.state", "v.title", "v.updated_at", "v.listing_id", "version_count"
    )


def stream_issue_latest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Streaming upsert of issue listings into a latest-version table keyed by issue."""
    state_dir = state_dir or job_dir(spark, "stream_issue_latest", root)
    run_to_log(latest_versions(read_stream(spark, root, "issue_listings")), state_dir, LATEST_SCHEMA, KEY)
    table = _read_table(spark, state_dir, LATEST_SCHEMA, KEY)
    return table.select(*[f.split()[0] for f in LATEST_SCHEMA.split(", ")])


# -- audit trails ------------------------------------------------------------------------

AUDIT_EVENTS_SCHEMA = (
    "org string, repo string, number bigint, event_id bigint, event_pos int, action string, timestamp string, "
    "actor string, label string, assignee string, milestone string"
)


def _timeline_columns(events: DataFrame) -> DataFrame:
    return events.select(
        *KEY,
        "event_id",
        "event_pos",
        "event",
        "created_at",
        F.col("actor.login").alias("actor"),
        F.col("label.name").alias("label"),
        F.col("assignee.login").alias("assignee"),
        F.col("milestone.title").alias("milestone"),
    )


def stream_audit_trails(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Each issue's audit trail, maintained as timeline events arrive in any order.

    The stream appends normalized events, each on its own, so neither its state nor a late event's cost
    grows with the length of a trail; events are brought into order on reading."""
    state_dir = state_dir or job_dir(spark, "audit_events", root)
    names = [f.split()[0] for f in AUDIT_EVENTS_SCHEMA.split(", ")]
    events = normalize_audit_events(_timeline_columns(read_stream(spark, root, "issue_events"))).select(*names)
    run_to_log(events, state_dir, AUDIT_EVENTS_SCHEMA, ["event_id"], output_mode="append")
    landed = keyed_log.read_rows(spark, f"{state_dir}/table", AUDIT_EVENTS_SCHEMA).select(*names).distinct()
    entry = F.struct("event_pos", "event_id", F.struct(*names[5:]).alias("event"))
    trails = landed.groupBy(*KEY).agg(F.sort_array(F.collect_list(entry)).alias("trail"))
    return trails.select(*KEY, F.transform("trail", lambda t: t["event"]).cast(EVENT_LIST).alias("audit_events"), F.size("trail").alias("event_count"))


# -- hourly comment counts ---------------------------------------------------------------

HOURLY_SCHEMA = "org string, repo string, hour timestamp, comments bigint"


def hourly_comment_counts(comments: DataFrame) -> DataFrame:
    """Distinct comments per repository and UTC hour; stream-safe."""
    distinct_comments = comments.dropDuplicates(["comment_id"])
    return distinct_comments.groupBy("org", "repo", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count("*").alias("comments")
    )


def stream_comment_counts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Hourly comment counts per repository from the comment feed as a stream."""
    state_dir = state_dir or job_dir(spark, "stream_comment_counts", root)
    key = ["org", "repo", "hour"]
    run_to_log(hourly_comment_counts(read_stream(spark, root, "issue_comments")), state_dir, HOURLY_SCHEMA, key)
    return _read_table(spark, state_dir, HOURLY_SCHEMA, key).select(*key, "comments")


# -- reference SQL (DuckDB): the final tables over the whole feed --------------------------

LATEST_VERSIONS_SQL = """
SELECT org, repo, number, state, title, updated_at, listing_id,
       count(DISTINCT listing_id) OVER (PARTITION BY org, repo, number) AS version_count
FROM issue_listings
QUALIFY row_number() OVER (PARTITION BY org, repo, number ORDER BY updated_at DESC, fetched_at DESC, listing_id) = 1
"""

STREAMED_TRAILS_SQL = f"""
SELECT org, repo, number,
       list({{'action': event, 'timestamp': {render.iso_utc_sql('created_at')}, 'actor': actor.login,
              'label': CASE WHEN event IN ('labeled', 'unlabeled') THEN label.name END,
              'assignee': CASE WHEN event IN ('assigned', 'unassigned') THEN assignee.login END,
              'milestone': CASE WHEN event IN ('milestoned', 'demilestoned') THEN milestone.title END}}
            ORDER BY event_pos, event_id) AS audit_events,
       CAST(count(*) AS INTEGER) AS event_count
FROM (SELECT DISTINCT * FROM issue_events)
WHERE event IN ('labeled', 'unlabeled', 'assigned', 'unassigned', 'milestoned', 'demilestoned', 'reopened', 'closed')
GROUP BY org, repo, number
"""

HOURLY_COMMENTS_SQL = """
SELECT org, repo, timezone('UTC', date_trunc('hour', created_at AT TIME ZONE 'UTC')) AS hour,
       count(DISTINCT comment_id) AS comments
FROM issue_comments
GROUP BY 1, 2, 3
"""
