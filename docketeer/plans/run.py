"""The harvest run as a job: check the configuration, export, record rejects and verdict.

Every run writes into a new folder ``<out_dir>/run=<run id>`` and finishes with a
``_DONE`` marker; the newest folder with a marker is the current output, so a new run
replaces the previous output for every reader as one step.  Earlier runs are superseded,
never deleted: removing them is left to the storage's retention policy.  A run whose
configuration is unreadable, or names a repository that cannot be resolved, fails before
anything is written, so the previous output stays current.

Outputs of a run folder:
  items/     the items document {items, metadata, warnings} as one file
  snapshot/  the keyed snapshot document {metadata, issues} as one file
  rejected/  rejected issues with their reason (JSON lines)
  missing/   configured repositories that cannot be resolved, with the reason (JSON lines)
  entries/   rejected configuration entries (JSON lines)
  verdict/   the one-row verdict (JSON lines)
"""

from __future__ import annotations

import argparse
import sys
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.issues import DEFAULT_CONFIG_ID
from ..sinks import export
from ..sources import config
from ..tables import Tables
from .harvest import Harvest

# what a run can record about itself
RUN_FIELDS = ("run_id", "run_attempt", "actor", "workflow", "ref", "sha")
DONE_MARKER = "_DONE"


def new_run_dir(out_dir: str) -> str:
    """A new, time-ordered run folder name under ``out_dir``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{out_dir.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def latest_run_dir(spark: SparkSession, out_dir: str) -> str | None:
    """The newest completed run folder under ``out_dir``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    runs = sorted(
        (st.getPath().toString() for st in fs.listStatus(root) if st.getPath().getName().startswith("run=")),
        reverse=True,
    )
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/{DONE_MARKER}")):
            return run
    return None


def _mark_done(spark: SparkSession, run_dir: str) -> None:
    spark.createDataFrame([(run_dir,)], "run string").coalesce(1).write.mode("errorifexists").json(
        f"{run_dir}/{DONE_MARKER}"
    )


def check_configuration(harvest: Harvest) -> tuple[bool, DataFrame]:
    """Whether the configuration is readable, and its unresolvable repositories."""
    missing = quality.missing_repositories(harvest.parsed, harvest.t.catalog_pages)
    return harvest.readable, missing


def run_harvest(
    spark: SparkSession,
    root: str,
    out_dir: str,
    config_id: int = DEFAULT_CONFIG_ID,
    ctx: export.RunContext | None = None,
    stop_on_missing: bool = True,
    lines: bool = False,
) -> tuple[Row, str | None]:
    """Run the harvest of one configuration over the landing tables in ``root``.

    Returns the verdict row and the run folder written (None when the run stopped before
    writing).  The verdict fails when the configuration is unusable, a configured
    repository cannot be resolved (unless ``stop_on_missing`` is false), any issue was
    rejected, or an exported issue carries errors.  With ``lines`` the items are written as
    JSON Lines plus a metadata file instead of one document, so no single task writes them."""
    ctx = ctx or export.RunContext()
    t = Tables(spark, root)
    h = Harvest(t, config_id)
    readable, missing = check_configuration(h)
    if not readable or (stop_on_missing and missing.limit(1).count() > 0):
        verdict = h.verdict().withColumn("succeeded", F.lit(False)).first()
        return verdict, None

    run_dir = new_run_dir(out_dir)
    meta_row = export.run_metadata(h.parsed, t.scope_configs).where(F.col("config_id") == config_id)
    consolidated = h.consolidated().persist()
    try:
        items = h.items(with_order=True)
        if lines:
            export.write_items_lines(items, export.items_metadata(meta_row, ctx), f"{run_dir}/items")
        else:
            export.write_items_document(items, export.items_metadata(meta_row, ctx), f"{run_dir}/items")
        export.write_snapshot_document(
            h.snapshot_records(), export.snapshot_metadata(meta_row, ctx), f"{run_dir}/snapshot"
        )
        h.rejected().write.mode("errorifexists").json(f"{run_dir}/rejected")
        missing.write.mode("errorifexists").json(f"{run_dir}/missing")
        config.rejected_entries(h.parsed).write.mode("errorifexists").json(f"{run_dir}/entries")
        verdict_df = h.verdict()
        verdict_df.coalesce(1).write.mode("errorifexists").json(f"{run_dir}/verdict")
        verdict = spark.read.json(f"{run_dir}/verdict").first()
        _mark_done(spark, run_dir)
    finally:
        consolidated.unpersist()
    return verdict, run_dir


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: run one configuration; exit status 0 only on success."""
    parser = argparse.ArgumentParser(description="Export the documentation issues of one harvest configuration.")
    parser.add_argument("--tables", required=True, help="folder holding the landing tables")
    parser.add_argument("--out", required=True, help="output folder; each run adds a run=<id> folder")
    parser.add_argument("--config-id", type=int, default=DEFAULT_CONFIG_ID)
    for name in RUN_FIELDS:
        parser.add_argument(f"--{name.replace('_', '-')}", help="recorded in the documents' metadata")
    parser.add_argument(
        "--allow-missing", action="store_true", help="export even when a configured repository cannot be resolved"
    )
    parser.add_argument("--lines", action="store_true", help="write items as JSON Lines plus a metadata file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("docketeer-harvest").getOrCreate()
    ctx = export.RunContext(**{name: getattr(args, name) for name in RUN_FIELDS})
    verdict, run_dir = run_harvest(
        spark, args.tables, args.out, args.config_id, ctx, stop_on_missing=not args.allow_missing, lines=args.lines
    )
    if run_dir is None:
        harvest = Harvest(Tables(spark, args.tables), args.config_id)
        for row in check_configuration(harvest)[1].collect():
            print(f"unresolved repository {row['org']}/{row['repo']}: {row['reason']}", file=sys.stderr)
    print(f"output: {run_dir or 'none'}; verdict: {verdict.asDict()}", file=sys.stderr)
    return 0 if verdict["succeeded"] else 1


if __name__ == "__main__":
    sys.exit(main())
