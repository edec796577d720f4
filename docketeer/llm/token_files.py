"""Token-id files compressed with a static range asymmetric numeral system (rANS).

Documents are written in ascending order of their ids as segments of a bounded number of tokens.  A
segment has one table of token frequencies, shared by its blocks.  Each block is encoded on its own, by
``LANES`` coder states that take turns over its tokens and write to one interleaved stream.  The final
states and the stream position of each block are checkpoints, so that blocks can be decoded in parallel
(here: all blocks of a segment in step) and single blocks can be read alone.  A CRC-32 of each block's
ids is checked on reading.

Segments are the rows of a Parquet dataset: Spark commits it as a whole, whatever task attempts fail.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .text_arrays import text_slices
from .token_cache import library_encoder, task_encoder

SEGMENT_TOKENS = 2_000_000
BLOCK_TOKENS = 16_384
LANES = 16
_SCALE = 18  # frequencies of a table add up to 2**18
_LOW = np.uint64(1 << 31)  # states stay between 2**31 and 2**63 and give up 32 bits at a time
_WORD = np.uint64(32)

_FIELDS = "part int, part_start long, tokens long, doc_ids binary, doc_tokens binary, symbols binary, frequencies binary, block_tokens int, states binary, block_words binary, words binary, checksums binary"


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    room = (1 << _SCALE) - len(symbols)
    if room < 0:
        raise ValueError(f"a segment has more than {1 << _SCALE} different tokens")
    shares = 1 + counts * room // len(ids)
    shares[np.argmax(counts)] += (1 << _SCALE) - shares.sum()
    return symbols.astype(np.int32), shares.astype(np.int32)


def encode_segment(ids: np.ndarray) -> dict[str, object]:
    """The compressed form of a non-empty array of token ids."""
    symbols, frequencies = _frequencies(ids)
    size = min(BLOCK_TOKENS, -(-len(ids) // LANES) * LANES)
    blocks = -(-len(ids) // size)
    places = np.full(blocks * size, int(np.argmax(frequencies)), np.int32)  # the last block is filled up
    place = np.zeros(int(symbols[-1]) + 1, np.int32)
    place[symbols] = np.arange(len(symbols))
    places[: len(ids)] = place[ids]
    steps = size // LANES
    places = places.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, blocks * LANES)
    share = frequencies.astype(np.uint64)
    start = np.cumsum(share) - share
    limit = share << np.uint64(63 - _SCALE)
    state = np.full(blocks * LANES, _LOW)
    words, given = np.empty(places.shape, np.uint32), np.empty(places.shape, bool)
    for step in range(steps - 1, -1, -1):
        now = places[step]
        f = share[now]
        full = state >= limit[now]
        words[step], given[step] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> _WORD, state)
        turns = state // f
        state = (turns << np.uint64(_SCALE)) + (state - turns * f) + start[now]
    by_block = lambda x: x.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    given = by_block(given)
    return {
        "symbols": symbols.tobytes(),
        "frequencies": frequencies.tobytes(),
        "block_tokens": size,
        "states": state.tobytes(),
        "block_words": given.sum(axis=(1, 2)).astype(np.int32).tobytes(),
        "words": by_block(words)[given].tobytes(),
        "checksums": np.array([zlib.crc32(ids[k : k + size].astype("<u4")) for k in range(0, len(ids), size)], np.uint32).tobytes(),
    }


def decode_segment(segment: dict[str, object], tokens: int) -> np.ndarray:
    """The ids of a segment; raises when a block does not match its checksum."""
    read = lambda name, kind: np.frombuffer(segment[name], kind)
    symbols, share = read("symbols", np.int32), read("frequencies", np.int32)
    state, stream = read("states", np.uint64).reshape(-1, LANES), np.append(read("words", np.uint32), 0).astype(np.uint64)
    words = read("block_words", np.int32)
    at = np.cumsum(words, dtype=np.int64) - words
    size = int(segment["block_tokens"])
    place_of = np.repeat(np.arange(len(symbols), dtype=np.int32), share)
    share = share.astype(np.uint64)
    start = np.cumsum(share) - share
    steps = size // LANES
    out = np.empty((len(state), steps, LANES), np.int32)
    for step in range(steps):
        slot = state & np.uint64((1 << _SCALE) - 1)
        now = place_of[slot]
        out[:, step] = now
        state = share[now] * (state >> np.uint64(_SCALE)) + slot - start[now]
        empty = state < _LOW
        order = np.cumsum(empty, axis=1)
        following = stream[np.minimum(at[:, None] + order - 1, len(stream) - 1)]
        state = np.where(empty, (state << _WORD) | following, state)
        at += order[:, -1]
    ids = symbols[out.reshape(-1)[:tokens]]
    for k, expected in enumerate(read("checksums", np.uint32).tolist()):
        if zlib.crc32(ids[k * size : (k + 1) * size].astype("<u4")) != expected:
            raise ValueError(f"block {k} does not match its checksum")
    return ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the texts of ``docs`` with the ``tokenizers`` library and write them to the new dataset ``path``.

    ``tokenizer`` is the JSON text of a tokenizer file; ``end_id`` follows every document, so a null or
    empty text gives one token.  Null document ids come first.  Documents are never cut: one longer than
    a segment is a segment of its own."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([(f.split()[0], {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in _FIELDS.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(library_encoder, shared.value)
        part, written = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids = [], [], []

        def segment() -> pa.RecordBatch:
            nonlocal written
            flat, counts = np.concatenate(ids), np.concatenate(lengths)
            row = {"part": part, "part_start": written, "tokens": len(flat), "doc_tokens": counts.tobytes()}
            with pa.BufferOutputStream() as sink:
                column = pa.concat_arrays(doc_ids)
                with pa.ipc.new_stream(sink, pa.schema([("doc_id", column.type)])) as writer:
                    writer.write_batch(pa.RecordBatch.from_arrays([column], ["doc_id"]))
                row["doc_ids"] = sink.getvalue().to_pybytes()
            written += len(flat)
            return pa.RecordBatch.from_pylist([row | encode_segment(flat)], schema)

        for batch in text_slices(batches):
            found, counts = encoder.encode(batch.column("text").fill_null("").to_pylist())
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            lengths.append(counts + 1)
            doc_ids.append(batch.column("doc_id"))
            if sum(map(len, ids)) >= SEGMENT_TOKENS:
                yield segment()
                doc_ids, lengths, ids = [], [], []
        if ids:
            yield segment()
        encoder.shrink()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _FIELDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` (unsigned
    32-bit, little-endian) of every document in the dataset ``path``.

    The driver reads one token count for each file written."""
    ship_package(spark)
    segments = spark.read.parquet(path)
    totals = sorted((r["part"], r["tokens"]) for r in segments.groupBy("part").agg(F.sum("tokens").alias("tokens")).toLocalIterator())
    starts, before = {}, 0
    for part, tokens in totals:
        starts[part] = before
        before += tokens

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids = decode_segment(row, row["tokens"]).astype("<u4")
                lengths = np.frombuffer(row["doc_tokens"], np.int64)
                ends = np.concatenate(([0], np.cumsum(lengths)))
                doc_ids = pa.ipc.open_stream(row["doc_ids"]).read_all().column("doc_id").combine_chunks()
                packed = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                first = starts[row["part"]] + row["part_start"]
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ends[:-1] + first), pa.array(lengths), packed], ["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
