"""Records dealt to weighted shards by rendezvous hashing.

Every shard bids for a record with a number drawn from the record's key and the shard's own number, and
the best bid wins.  A bid depends on nothing else, so a new shard only takes the records that it wins,
and no record moves between two old shards.  A shard's share of all keys follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 65_536  # groups in which slots are numbered, over all shards
REPEATS = 100_000  # slots of one repeated row that are listed at a time


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that ``key`` belongs to; ``weights`` holds one positive weight for each shard.

    Rows without a key all belong to one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    # 53 bits of the hash as a number between 0 and 1; its logarithm over the weight is the shard's bid
    drawn = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    bids = F.transform(F.array(*[F.lit(float(w)) for w in weights]), lambda w, shard: F.struct((-F.ln(drawn(shard)) / w).alias("bid"), shard.alias("shard")))
    return F.array_min(bids)["shard"]


def place_records(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and the columns ``keep`` of every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus 8 for the id; a null text counts as empty.  Slots
    number the rows of each shard from 0 without a gap, in the same way whatever the order of the rows.
    Texts are not shuffled, and neither a large shard nor a key that very many rows repeat is numbered
    in one piece: slots are counted in slices of a shard, equal rows together."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + F.lit(8)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shard_of(F.col(doc_id), weights).alias("shard"),
        *[c.alias(name) for name, c in (keep or {}).items()],
    )
    order = ["doc_id", "size", "text_crc32", *(keep or {})]
    slices = max(1, GROUPS // len(weights))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slices)).cast("int"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slice").count().select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("shard", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.groupBy("shard", "slice", *order)
        .agg(F.count("*").alias("rows"))
        .withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(F.broadcast(starts), ["shard", "slice"])  # at most GROUPS rows
        .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(REPEATS).cast("long"))))
        .withColumn("repeat", F.explode(F.sequence("from", F.least(F.col("from") + REPEATS, "rows") - 1)))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("earlier") + F.col("repeat")).alias("slot"), *(keep or {}))
    )


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], doc_id: str = "doc_id", files: int = 1) -> None:
    """Write the rows of ``docs`` as a new Parquet dataset with one folder for each shard, in ``files`` files each.

    Rows are dealt to the files by all their columns, so repeated ids do not crowd one file.  The folders
    are named after the column ``shard``, which ``docs`` must not have."""
    if "shard" in docs.columns:
        raise ValueError("the rows already have a column named shard")
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    placed = docs.withColumn("shard", shard_of(F.col(doc_id), weights)).withColumn("file of shard", F.pmod(whole, F.lit(files)))
    dealt = placed.repartition(len(weights) * files, "shard", "file of shard").drop("file of shard")
    dealt.write.partitionBy("shard").parquet(path)
