"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three UTF-8 bytes of lower-case letters,
other characters counting as one gap) in order of frequency.  A document's own list is compared with
each profile: every n-gram adds the distance between its two ranks, or the largest distance where the
profile lacks it.  The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .scoring import add_text_columns, filter_by_text
from .text_arrays import text_bytes, text_slices

PROFILE_SIZE = 300
UNKNOWN = "und"
LOWEST_SCORE = 0.15
_GAP = ord("_")

_LETTER = np.full(256, _GAP, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _grams(column: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams of each text as integers, one entry per occurrence."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    data = _LETTER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != _GAP) | (data[:-1] != _GAP)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.concatenate(([0], np.cumsum(keep)))[offsets]
    data = data[keep].astype(np.uint32)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        own = data[a:b]
        pairs = (own[:-1] << np.uint32(8)) | own[1:]
        triples = (pairs[:-1] << np.uint32(8)) | own[2:]
        yield np.concatenate((own[own != _GAP], pairs, triples))


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    starts = np.flatnonzero(np.concatenate(([len(grams) > 0], grams[1:] != grams[:-1])))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def count_grams(docs: DataFrame, text: str, language: str) -> DataFrame:
    """``language``, ``gram``, ``n``: occurrences in all texts of each language, summed per partition first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in text_slices(batches):
            found: dict[str, list[np.ndarray]] = {}
            for name, grams in zip(batch.column("language").to_pylist(), _grams(batch.column("text"))):
                found.setdefault(name, []).append(grams)
            for name, parts in found.items():
                grams, n = _counted(np.concatenate(parts))
                if name in totals:
                    both = np.concatenate((totals[name][0], grams))
                    grams, place = np.unique(both, return_inverse=True)
                    n = np.bincount(place, np.concatenate((totals[name][1], n))).astype(np.int64)
                totals[name] = grams, n
        for name, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                ["language", "gram", "n"],
            )

    rows = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    counts = rows.where("text is not null and language is not null").mapInArrow(count, "language string, gram long, n long")
    return counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


class Profiles:
    """The n-gram ranks of every language, small enough to go to each task (a few KB a language)."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.size = size
        self.languages = sorted(ranked)
        self.grams = np.unique(np.array([g for grams in ranked.values() for g in grams], np.uint32))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int32)
        for k, name in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, np.array(ranked[name], np.uint32)), k] = np.arange(len(ranked[name]))

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 (nothing in common) to 1 (the same order)."""
        names, scores = [], np.zeros(len(column))
        for row, grams in enumerate(_grams(column)):
            best = UNKNOWN
            if self.languages and self._has_letter(column, row, grams):
                grams, n = _counted(grams)
                order = (n.astype(np.uint64) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - grams)
                if len(order) > self.size:
                    order = np.partition(order, len(order) - self.size)[-self.size :]
                top = (np.uint64(0xFFFFFFFF) - (np.sort(order)[::-1] & np.uint64(0xFFFFFFFF))).astype(np.uint32)
                place = np.searchsorted(self.grams, top)
                place[self.grams[np.minimum(place, len(self.grams) - 1)] != top] = len(self.grams)
                ranks = self.ranks[place]
                away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
                k = int(np.argmin(away))
                best, scores[row] = self.languages[k], 1 - away[k] / (self.size * len(top))
            names.append(best)
        return names, scores

    @staticmethod
    def _has_letter(column: pa.Array, row: int, grams: np.ndarray) -> bool:
        small = grams[grams < 128]
        return bool(((small != _GAP) & (small > 0)).any()) or (len(grams) > 0 and any(c.isalpha() for c in column[row].as_py() or ""))


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Count the n-grams of all given documents and keep each language's ``size`` most frequent ones.

    Rows without text or language are left out.  Equal counts are ordered by n-gram.  Only the
    profiles, ``size`` numbers a language, reach the driver."""
    ship_package(docs.sparkSession)
    top = (
        count_grams(docs, text, language)
        .groupBy("language")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, size).alias("top"))
    )
    return Profiles({r.language: [g.gram for g in r.top] for r in top.toLocalIterator()}, size)


_ADDED = {"lang_pred": T.StringType(), "score": T.DoubleType()}


def _predictor(profiles: Profiles) -> Callable[[pa.Array], list[pa.Array]]:
    def predict(texts: pa.Array) -> list[pa.Array]:
        names, scores = profiles.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return predict


def identify_language(docs: DataFrame, profiles: Profiles, doc_id: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``lang_pred`` and ``score`` of every row of ``docs``.

    A text that is null or has no letter gets ``und`` and 0, as every text does without profiles.
    Equal distances go to the language that comes first by name."""
    return add_text_columns(docs, text, {"doc_id": F.col(doc_id), **(keep or {})}, _ADDED, _predictor(profiles))


def keep_known_languages(docs: DataFrame, profiles: Profiles, lowest: float = LOWEST_SCORE, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the profiles' languages: it has letters, and at
    least the score ``lowest``, which a text in another script or language family does not reach."""

    def keep(texts: pa.Array) -> pa.Array:
        names, scores = profiles.predict(texts)
        return pa.array((np.array(names, object) != UNKNOWN) & (scores >= lowest), pa.bool_())

    return filter_by_text(docs, text, keep)
