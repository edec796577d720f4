"""Access to the landing tables of a harvest, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import prepare_session

LANDING_TABLES = (
    "scope_configs",
    "catalog_pages",
    "issue_listings",
    "issue_comments",
    "issue_events",
    "fetch_errors",
    "item_pages",
    "export_snapshots",
)


def table_path(root: str, name: str) -> str:
    """Path of a landing table's Parquet dataset in ``root`` (local or any Hadoop scheme)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table; column pruning and filters reach the Parquet scan."""
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).issue_listings`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
