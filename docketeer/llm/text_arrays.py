"""Whole text columns as flat numpy arrays: word hashes and shingles without a Python loop per word.

Words are runs of bytes other than the ASCII white-space characters.  A word is known by a 64-bit
hash; two different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 19  # bytes hashed at a time, so that the temporary arrays stay in the processor's cache
SLICE = 1 << 20  # bytes of text taken from a batch at a time

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        size = 1 << max(size, PIECE + 1).bit_length()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
        del _powers[:-2]
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it


def release_memory() -> None:
    """Give freed memory back to the system: idle workers stay beside the tasks that follow."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str | int = "text", limit: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text.

    Freed memory goes back to the system after the last one."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last byte of every word; ``separator`` says of each byte whether it is outside words."""
    inside = ~separator[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words in them.

    ``fold_case`` reads A-Z as a-z."""
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    starts, ends = word_spans(data, offsets, separator)
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # pieces of whole words
        begin = starts[word]
        until = max(word + 1, int(np.searchsorted(ends, begin + PIECE)))
        piece = data[begin : ends[until - 1] + 1]
        powers, inverse = _power_tables(len(piece))
        terms = values[piece] * powers[: len(piece)]
        sums = np.cumsum(terms, dtype=np.uint64)
        s, e = starts[word:until] - begin, ends[word:until] - begin
        hashes[word:until] = (sums[e] - sums[s] + terms[s]) * inverse[s]
        word = until
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingles of ``size`` words; fewer words make one shingle, none no shingle."""
    factors = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    windows = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        windows += words[k : k + len(windows)] * factors[k]
    windows = mix(windows)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            found = np.sort(windows[a : b - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif b > a:
            yield mix((words[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]
