"""Session settings the operators rely on."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Render and bucket times in UTC, as every exported text time is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings every reader relies on: UTC times, JSON objects whose repeated keys keep
    their last value (as common JSON parsers do) instead of failing to parse, and small batches
    for Python workers."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    # rows reach Python in batches of bounded size, however long their texts are
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (pandas UDFs,
    ``mapInPandas``, stateful streams), once per application.

    A cluster normally installs the package or passes it with ``--py-files``; shipping a
    zip of the running code as well keeps workers on the same version as the driver."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="docketeer-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "docketeer"), "zip", root_dir=os.path.dirname(package), base_dir=os.path.basename(package)
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def state_root(spark: SparkSession) -> str:
    """Folder for stream checkpoints, intermediate results and incrementally maintained tables.

    The cluster's ``spark.checkpoint.dir`` when it is set.  Where it is unset, a single-machine
    session uses a folder under its warehouse directory; a cluster session stops with an error,
    since its executors would each write to their own disk.
    """
    configured = checkpoint_dir(spark)
    if not configured:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share (master: {master})")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_docketeer_state"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input: a restart finds its own progress."""
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.encode("utf-8")).hexdigest()[:16]
    return f"{state_root(spark)}/{job}/{tag}"
