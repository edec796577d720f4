"""Training sequences of power-of-two length, none of which crosses documents.

A document's token count is written as a sum of powers of two up to the longest sequence: a document
of 5,000 tokens gives 2048 + 2048 + 512 + 256 + 128 + 8.  Every piece is a sequence of its own, so no
padding is needed and attention never reaches another document.  Batches are formed from sequences of
one length, so every partition of the result holds a single length, and so does every file written from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text_arrays import text_slices
from .token_cache import library_encoder, task_encoder

LONGEST = 2048


def binary_pieces(lengths: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of all documents, longest first, and the number of pieces of each document."""
    bits = np.arange(longest.bit_length() - 2, -1, -1)
    set_bits = (lengths[:, None] >> bits) & 1
    whole = lengths // longest
    # one column for the full sequences, repeated as often as they occur, then one for each smaller power
    repeats = np.column_stack((whole, set_bits))
    sizes = np.broadcast_to(np.concatenate(([longest], 1 << bits)), repeats.shape)
    return np.repeat(sizes.ravel(), repeats.ravel()), repeats.sum(axis=1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = LONGEST, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` (place in the document's ids), ``length``, ``ids``
    (unsigned 32-bit, little-endian), ``doc_tokens`` and ``sequence_id``.

    ``tokenizer`` is the JSON text of a tokenizer file; ``end_id`` follows the ids of every document,
    so a null or empty text gives one sequence of length 1.  ``longest`` is a power of two.  Rows that
    repeat a ``doc_id`` are packed each on its own.  Sequence ids are unique, not consecutive.

    Every partition holds sequences of one length, and every length is spread over many partitions."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"{longest} is not a power of two")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(library_encoder, shared.value)
        for batch in text_slices(batches):
            ids, lengths = encoder.encode(batch.column("text").fill_null("").to_pylist())
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            lengths = lengths + 1
            sizes, pieces = binary_pieces(lengths, longest)
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            owner = np.repeat(np.arange(len(lengths)), pieces)
            starts = offsets[:-1] - (np.cumsum(lengths) - lengths)[owner]
            packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(starts), pa.array(sizes.astype(np.int64)), packed, pa.array(lengths[owner])],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )
        encoder.shrink()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    packed = rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return _by_length(packed.withColumn("sequence_id", F.monotonically_increasing_id()), longest)


def _by_length(sequences: DataFrame, longest: int) -> DataFrame:
    """Deal sequences out so that no partition mixes lengths.

    A document has any number of the longest sequences but at most one of each shorter length, so the
    longest get as many partitions as other shuffles have, and each shorter length a quarter of that."""
    most = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fewer = -(-most // 4)
    power = F.bit_count(F.col("length") - 1)
    own = F.when(F.col("length") == longest, most).otherwise(fewer)
    bucket = power * fewer + F.pmod(F.xxhash64("sequence_id"), own)
    return sequences.repartitionById((longest.bit_length() - 1) * fewer + most, bucket.cast("int"))


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write the sequences of ``pack_documents`` to a new dataset with one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
