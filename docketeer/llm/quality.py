"""Text quality by supervised subword embeddings.

Every word and every character n-gram of a text (n-grams run across the gaps between words) is hashed
to a row of a learned embedding table.  A text is the average of these vectors, and a softmax over the
average gives its class.  The table and the output layer are trained together with stochastic gradient
descent in numpy, on a bounded sample of labelled texts.

The class probability depends on the average only through its product with the output weights, so for
scoring each row of the table is multiplied with them once, and a text's score takes one number a feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .samples import labelled_sample
from .scoring import add_text_columns
from .text_arrays import mix, text_bytes, text_slices, word_hashes

SAMPLE_ROWS = 4000
BUCKETS = 1 << 16
GRAM_SIZES = (2, 3, 4)
DIMENSIONS = 8
_REPEATED = 0  # the bucket of a word that repeats the word before it


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """The embedding rows of each text's words and n-grams, one entry per occurrence."""
    data, offsets = text_bytes(column)
    words, first = word_hashes(data, offsets, fold_case=False)
    hashed = (words % np.uint64(BUCKETS)).astype(np.int32)
    again = np.full(len(words), -1, np.int32)
    again[1:][words[1:] == words[:-1]] = _REPEATED
    code = np.zeros(len(data), np.uint32)
    grams = []
    for size in range(1, max(GRAM_SIZES) + 1):
        # the last `size` bytes are the whole state, so a window's number is its own and not a prefix's
        code = code[: len(data) - size + 1] << np.uint32(8) | data[size - 1 :] if len(data) >= size else code[:0]
        if size in GRAM_SIZES:
            spread = (code * np.uint32(0x9E3779B1)) ^ np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)
            grams.append(((spread * np.uint32(0xC2B2AE35)) >> np.uint32(16)).astype(np.int32))
    for k in range(len(offsets) - 1):
        a, b, u, v = int(offsets[k]), int(offsets[k + 1]), int(first[k]), int(first[k + 1])
        repeats = again[u + 1 : v]
        yield np.concatenate(
            [hashed[u:v], repeats[repeats >= 0], *(g[a : max(a, b - size + 1)] for size, g in zip(GRAM_SIZES, grams))]
        )


class QualityModel:
    """What scoring needs of the trained network: one number a bucket and the intercept (256 KB)."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, column: pa.Array) -> np.ndarray:
        logits = [self.weights[f].mean(dtype=np.float64) if len(f) else 0.0 for f in _features(column)]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, float) + self.bias, -30, 30)))


def _train(rows: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float, seed: int) -> QualityModel:
    draw = np.random.default_rng(seed)
    table = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    output[:, 1] = draw.normal(0, 0.1, DIMENSIONS)
    steps = epochs * len(labels)
    done = 0
    for _ in range(epochs):
        for k in draw.permutation(len(labels)):
            share = (counts[k] / counts[k].sum()).astype(np.float32)
            mean = share @ table[rows[k]]
            z = mean @ output + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[k]] -= 1
            step = rate * (1 - done / steps)
            table[rows[k]] -= (step * share * len(share) ** 0.5)[:, None] * (output @ p)
            output -= step * np.outer(mean, p)
            bias -= step * p
            done += 1
    return QualityModel(table @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS, epochs: int = 8, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Fit the classifier on at most ``rows`` labelled texts, taken whole.

    The tasks send the driver each text's distinct buckets with their counts, at most ``BUCKETS`` of
    them however long the text is.  Without texts of both classes every score is 0.5."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [np.unique(f, return_counts=True) for f in _features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label"),
                    pa.array([u.astype(np.int32).tobytes() for u, _ in found], pa.binary()),
                    pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary()),
                ],
                ["label", "buckets", "counts"],
            )

    sample = labelled_sample(docs, labels, label, rows).mapInArrow(count, "label int, buckets binary, counts binary").toArrow()
    known = sorted((b, n, y) for b, n, y in zip(*(sample.column(c).to_pylist() for c in ("buckets", "counts", "label"))) if b)
    target = np.array([y for _, _, y in known], int)
    if len(set(target.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    return _train([np.frombuffer(b, np.int32) for b, _, _ in known], [np.frombuffer(n, np.int32) for _, n, _ in known], target, epochs, rate, seed)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``score`` (higher: class 1 likelier) and the columns ``keep`` of every row of ``docs``.

    Null and empty texts get the score of the intercept alone."""
    columns = {"doc_id": F.col(doc_id), **(keep or {})}
    return add_text_columns(docs, text, columns, {"score": T.DoubleType()}, lambda texts: [pa.array(model.score(texts))])
