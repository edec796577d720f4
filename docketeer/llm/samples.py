"""Bounded, balanced samples of labelled documents for training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, half of them of each class
    as far as there are so many.

    Documents are taken in the order of a hash of their id, so the sample is the same on every run and
    does not favour a source.  Labels other than 0 and 1, null texts and ids without a document are left
    out; the sample is small by its bound, hence broadcast to the scan of the texts."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    order = F.xxhash64("doc_id")
    # ranks within slices first, so that no task sorts all rows of a class
    local = Window.partitionBy("label", F.pmod(order, F.lit(256))).orderBy(order, "doc_id")
    whole = Window.partitionBy("label").orderBy(order, "doc_id")
    few = (
        known.dropDuplicates(["doc_id"])
        .withColumn("place", F.row_number().over(local))
        .where(F.col("place") <= rows // 2)
        .withColumn("place", F.row_number().over(whole))
        .where(F.col("place") <= rows // 2)
    )
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(few.select("doc_id", "label")), "doc_id").select("text", "label")
