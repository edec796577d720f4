"""Exact duplicates by deterministic block naming, in DataFrame operations only.

A text is cut into blocks of a fixed number of characters.  The distinct blocks are sorted and
numbered, so equal blocks have the same integer name and different blocks never do.  Then the names
of adjacent blocks are paired and the distinct pairs numbered in the same way, again and again, until
one name stands for each text.  Two texts have one identity exactly when they are equal.

A hash only leads from a block to its name: before it is used, the sorted blocks show that no two of
them share it, and otherwise another hash is taken.  So texts are shuffled once, with copies merged
before the shuffle, and every later step moves a few integers per block.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import state_root

BLOCK = 4096


def _named(parts: DataFrame, content: list[str]) -> DataFrame:
    """Replaces the columns ``content`` by ``name``, an integer for each distinct content."""
    for seed in count():
        marked = parts.withColumn("mark", F.xxhash64(F.lit(seed), *content))
        names = (
            marked.groupBy("mark", *content)
            .agg(F.lit(1))
            .sortWithinPartitions(*content)
            .select("mark", F.monotonically_increasing_id().alias("name"))
            .checkpoint()
        )
        if names.groupBy("mark").count().where("count > 1").isEmpty():
            return marked.drop(*content).join(names, "mark").drop("mark")


def text_identities(docs: DataFrame, text: str = "text", keep: dict[str, Column] | None = None, block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` and ``blocks``, ``name``, equal for two rows
    exactly when their texts are equal.

    A null text counts as empty.  Other columns of ``docs`` are not read, whatever their names."""
    state_root(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    pieces = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    # a new name for the text keeps it apart from the columns that the caller asks for
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in (keep or {}).items()]).alias("kept"),
        F.when(value == "", F.array(F.lit(""))).otherwise(pieces).alias("pieces"),
    )
    parts = rows.select("row", "kept", F.size("pieces").alias("blocks"), F.posexplode("pieces").alias("pos", "piece"))
    parts = parts.withColumn("kept", F.when(F.col("pos") == 0, F.col("kept")))
    parts = _named(parts, ["piece"]).withColumn("left", F.col("blocks")).checkpoint()
    done = parts.where("left = 1")
    while not (parts := parts.where("left > 1")).isEmpty():
        even = F.col("pos") % 2 == 0
        pairs = parts.groupBy("row", "blocks", "left", F.shiftright("pos", 1).alias("half")).agg(
            F.max(F.when(even, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b"),
            F.first("kept", ignorenulls=True).alias("kept"),
        )
        pairs = pairs.select("row", "kept", "blocks", F.col("half").alias("pos"), "a", "b", F.ceil(F.col("left") / 2).cast("int").alias("left"))
        parts = _named(pairs, ["a", "b"]).checkpoint()
        done = done.unionByName(parts.where("left = 1"))
    return done.select("kept.*", "blocks", "name").drop("_")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns ``keep`` for every row of ``docs``.

    Of equal texts the row with the largest id stays.  Of rows repeated with one id and one text, all
    have the same ``kept``; ``drop_duplicates`` keeps one of them.  An empty table gives no row."""
    named = text_identities(docs, text, {"doc_id": F.col(doc_id), **(keep or {})})
    groups = named.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # the added key makes both sides of the join shuffle, so that a very large group can be split
    spread = lambda df: df.withColumn("spread", F.xxhash64("blocks", "name"))
    return (
        spread(named)
        .join(spread(groups), ["spread", "blocks", "name"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *(keep or {}))
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text a row with a larger ``doc_id`` also has.

    All columns stay as they are.  Rows without a ``doc_id`` go when another row has their text."""
    # the digest only tells apart rows that share an id
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    kept = duplicate_groups(docs, keep={"digest": digest}).where("kept").select(F.col("doc_id").alias("kept id"), F.col("digest").alias("kept digest"))
    marked = docs.withColumn("text digest", digest)
    same = F.col("doc_id").eqNullSafe(F.col("kept id")) & (F.col("text digest") == F.col("kept digest"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text digest"]).drop("text digest")
