"""Toxicity by a convolutional text classifier, with thresholds calibrated by language.

Words are looked up by hash in a learned embedding table.  Filters one, two and three words wide slide
over the text, each keeps its highest response (max pooling), and a logistic layer turns these into a
probability.  The network is trained on all labelled texts where they lie: in every epoch each partition
goes on from the common weights with its own texts, and the mean of their changes makes the next weights.
A fifth of the texts is held back to set one threshold per language, which the final scores carry to 0.5.

The ``VOCABULARY`` words found in most texts have an embedding each.  All others, and words found in fewer
than ``MIN_TEXTS`` texts, share one, so that the network cannot learn texts by their rare words, and a word
it never saw cannot look like one that it knows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import broadcast_if_small
from ..session import ship_package, state_root
from .language import Profiles
from .scoring import add_text_columns, filter_by_text
from .text_arrays import text_bytes, text_slices, word_hashes

VOCABULARY = 1 << 16
PIECE_WORDS = 8192  # of a text looked at in one go
LOGIT_STEPS = 64  # thresholds are found to this part of a logit
MIN_TEXTS = 5
BROADCAST_LABELS = 2_000_000  # of 12 bytes each; more labels are joined by a shuffle of the texts
PRIOR_TEXTS = 10.0
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
_WIDTH = [i for i, width in enumerate(WIDTHS) for _ in range(width)]  # of each place in a window of each width
_PLACE = np.array([[k] for width in WIDTHS for k in range(width)])


class ToxicityModel:
    """The trained network in the form that scoring uses (a few MB, bounded by the vocabulary)."""

    def __init__(self, words: np.ndarray, parts: np.ndarray, output: np.ndarray, bias: float):
        self.words = words
        self._filled: np.ndarray | None = None  # by the first 18 bits: whether any known word starts with them
        self.parts = parts.astype(np.float32)  # what each word adds to each filter at each place of its window
        self.output, self.bias = output, bias
        self.languages: Profiles | None = None
        self.thresholds: dict[str, float] = {}

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The table row of each word; the last row stands for all unknown words."""
        if len(self.words) == 0:
            return np.zeros(len(hashes), np.int64)
        if self._filled is None:
            self._filled = np.zeros(1 << 18, bool)
            self._filled[(self.words >> np.uint64(46)).astype(np.int64)] = True
        out = np.full(len(hashes), len(self.words), np.int64)
        maybe = np.flatnonzero(self._filled[(hashes >> np.uint64(46)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        out[maybe] = np.where(self.words[place] == hashes[maybe], place, len(self.words))
        return out

    def logit(self, numbers: np.ndarray) -> float:
        """Of the text with these word numbers."""
        highest = [_pooled(self.parts[piece].T.copy(), False)[0] for piece in _bounded(numbers)]
        return self.bias + np.max(highest, axis=0) @ self.output

    def logits(self, column: pa.Array) -> np.ndarray:
        words, first = word_hashes(*text_bytes(column))
        words = self.numbers(words)
        return np.array([self.logit(words[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], float)

    def score(self, column: pa.Array) -> np.ndarray:
        logits = self.logits(column)
        if self.languages is not None:
            names, _ = self.languages.predict(column)
            logits -= np.array([self.thresholds.get(n, 0.0) for n in names])
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _pooled(near: np.ndarray, places: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The highest response of each filter, at least 0, and with ``places`` where its window starts.

    ``near`` has a column for each word and a row for each width, place in the window and filter."""
    best, where = np.zeros(FILTERS * len(WIDTHS)), np.full(FILTERS * len(WIDTHS), -1)
    row = 0
    for i, width in enumerate(WIDTHS):
        n = near.shape[1] - width + 1
        if n < 1:
            break
        response = near[row : row + FILTERS, :n]
        for k in range(1, width):
            response = response + near[row + k * FILTERS : row + (k + 1) * FILTERS, k : k + n]
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        if places:
            top = response.argmax(axis=1)
            high = response[np.arange(FILTERS), top]
            where[own] = np.where(high > 0, top, -1)
        else:
            high = response.max(axis=1)
        best[own] = np.maximum(high, 0)
        row += width * FILTERS
    return best, where


def _bounded(words: np.ndarray) -> list[np.ndarray]:
    """A text in pieces of at most ``PIECE_WORDS`` words, which overlap so that every window is whole in one."""
    step = PIECE_WORDS - WIDTHS[-1] + 1
    return [words[k : k + PIECE_WORDS] for k in range(0, max(1, len(words) - WIDTHS[-1] + 1), step)]


def _highest(near: Callable[[np.ndarray], np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_pooled`` over a whole text, however long; ``near`` gives its argument for some words."""
    pieces = _bounded(words)
    best, where = _pooled(near(pieces[0]))
    for k, piece in enumerate(pieces[1:], 1):
        high, at = _pooled(near(piece))
        more = high > best
        best, where = np.where(more, high, best), np.where(more, at + k * (PIECE_WORDS - WIDTHS[-1] + 1), where)
    return best, where


class _Weights:
    """All that is learned, as views of one array, so that the changes of several tasks can be added up."""

    def __init__(self, rows: np.ndarray, size: int):
        self.rows, self.table = rows, rows[: size + 1]
        count = len(_WIDTH) * FILTERS
        # for each width, place in the window and filter what it makes of a word's embedding
        self.filters = rows[size + 1 : size + 1 + count].reshape(len(_WIDTH), FILTERS, DIMENSIONS)
        rest = rows[size + 1 + count :].reshape(-1)
        self.output, self.bias = rest[: FILTERS * len(WIDTHS)], rest[FILTERS * len(WIDTHS) :][:1]

    @staticmethod
    def start(log_odds: np.ndarray, seed: int) -> _Weights:
        """The first dimension starts as the word's log odds of the positive class; the filters that read it
        start in use, the others join as far as they help."""
        draw, size = np.random.default_rng(seed), len(log_odds)
        others = len(_WIDTH) * FILTERS - -(FILTERS * len(WIDTHS) + 1) // DIMENSIONS
        weights = _Weights(draw.normal(0, 0.01, (size + 1 + others, DIMENSIONS)), size)
        weights.table[:-1, 0], weights.table[-1] = log_odds, 0
        weights.output[:], weights.bias[:] = 0, -2.0
        for k in range(len(WIDTHS)):
            weights.filters[_WIDTH.index(k), 0, 0] = 1
            weights.output[k * FILTERS] = 1 / len(WIDTHS)
        return weights

    def learn(self, own: np.ndarray, label: int, step: float) -> None:
        """One step of gradient descent on the text with the word numbers ``own``."""
        if len(own) == 0:
            return
        filters = self.filters.reshape(-1, DIMENSIONS)
        pooled, where = _highest(lambda piece: filters @ self.table[piece].T, own)
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias[0], -30, 30))) - label
        pull = np.where(where >= 0, step * error * self.output, 0).reshape(len(WIDTHS), FILTERS)[_WIDTH, :, None]
        self.output -= step * (error * pooled + 1e-4 * self.output)
        self.bias -= step * error
        word = own[np.minimum(np.maximum(where, 0).reshape(len(WIDTHS), FILTERS)[_WIDTH] + _PLACE, len(own) - 1)]
        to_table = pull * self.filters
        self.filters -= pull * self.table[word]
        np.subtract.at(self.table, word.ravel(), to_table.reshape(-1, DIMENSIONS))
        self.table[-1] = 0

    def model(self, words: np.ndarray) -> ToxicityModel:
        return ToxicityModel(words, self.table @ self.filters.reshape(-1, DIMENSIONS).T, self.output, float(self.bias[0]))


def _words(text: pa.Scalar) -> np.ndarray:
    """The word hashes of a text stored compressed, which takes a fraction of their own size."""
    data = np.frombuffer(zlib.decompress(text.as_buffer()), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word``, ``clean`` and ``toxic``: in how many texts of each class a word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            labels = batch.column("label").to_numpy()
            own = [np.unique(_words(text)) for text in batch.column("text")]
            words, row = np.unique(np.concatenate(own), return_inverse=True) if own else (np.zeros(0, np.uint64), np.zeros(0, int))
            toxic = np.bincount(row, np.repeat(labels, [len(w) for w in own]), len(words)).astype(np.int64)
            found = np.bincount(row, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(found - toxic), pa.array(toxic)], ["word", "clean", "toxic"])

    found = texts.select("label", "text").mapInArrow(count, "word long, clean long, toxic long")
    return found.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _numbered(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """``label`` and ``numbers``: the rows of each text's words in the table of embeddings, found once for all epochs."""
    known = ToxicityModel(words, np.zeros(0), np.zeros(0), 0.0)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [zlib.compress(known.numbers(_words(text)).astype(np.int32), 1) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(own, pa.binary())], ["label", "numbers"])

    return texts.select("label", "text").mapInArrow(number, "label int, numbers binary").checkpoint()


def _epoch(texts: DataFrame, size: int, weights: _Weights, step: float) -> None:
    """Let every partition learn from its texts and add the mean of their changes to ``weights``."""
    shared = texts.sparkSession.sparkContext.broadcast(weights.rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value
        own, seen = _Weights(before.copy(), size), False
        for batch in batches:
            for text, label in zip(batch.column("numbers"), batch.column("label").to_pylist()):
                own.learn(np.frombuffer(zlib.decompress(text.as_buffer()), np.int32), label, step)
                seen = True
        if seen:
            change = own.rows - before
            rows = np.flatnonzero(change.any(axis=1))
            columns = [pa.array(np.append(rows, -1)), *(pa.array(np.append(c, 1.0)) for c in change[rows].T)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", *(f"d{k}" for k in range(DIMENSIONS))]
    changes = texts.mapInArrow(learn, "row long, " + ", ".join(f"{n} double" for n in names[1:]))
    table = changes.groupBy("row").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow()
    rows, sums = table.column("row").to_numpy(), np.column_stack([table.column(n).to_numpy() for n in names[1:]])
    partitions = sums[rows == -1].max(initial=1.0)  # each has sent a row of ones
    weights.rows[rows[rows >= 0]] += sums[rows >= 0] / partitions
    shared.destroy()


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of its gap; of several such gaps the widest.

    ``clean`` and ``toxic`` are the numbers of texts at each of the ascending ``logits``."""
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    edges = np.concatenate(([logits[0] - 1], logits, [logits[-1] + 1]))
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    k = int(np.argmax(gaps))
    return float((edges[k] + edges[k + 1]) / 2)


def _calibrate(model: ToxicityModel, texts: DataFrame, languages: Profiles) -> None:
    """Set the thresholds of ``model`` from the number of texts at each rounded logit."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.array([model.logit(model.numbers(_words(text))) for text in batch.column("text")], float)
            places = np.rint(np.clip(logits, -30, 30) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("language"), pa.array(places), batch.column("label")], ["language", "place", "label"])

    placed = texts.select("language", "text", "label").mapInArrow(place, "language string, place long, label int")
    found = placed.groupBy("language", "place").agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).toArrow()
    language = np.array(found.column("language").to_pylist())
    places, clean, toxic = (found.column(c).to_numpy() for c in ("place", "clean", "toxic"))

    def cut(some: np.ndarray, least: int, otherwise: float) -> float:
        if not clean[some].sum() or not toxic[some].sum() or clean[some].sum() + toxic[some].sum() < least:
            return otherwise
        own, row = np.unique(places[some], return_inverse=True)
        return _threshold(own / LOGIT_STEPS, np.bincount(row, clean[some]), np.bincount(row, toxic[some]))

    common = cut(np.ones(len(places), bool), 0, 0.0)
    model.languages = languages
    model.thresholds = {name: cut(language == name, 20, common) for name in [*languages.languages, "und"]}


def train_toxicity(docs: DataFrame, labels: DataFrame, languages: Profiles, label: str = "toxic", epochs: int = 6, rate: float = 0.01, seed: int = 1) -> ToxicityModel:
    """Fit the network on all labelled texts and calibrate it for each language of ``languages``.

    Labels other than 0 and 1, null texts and ids without a document are left out; of several labels of one
    document the highest counts.  The driver sees word counts and weights of the vocabulary, never a text.

    A fifth of the documents sets the thresholds; a language with fewer than 20 texts or one class there
    keeps the threshold of all texts.  Languages are read from the texts, never from a column.  Without
    texts of both classes every score is 0.5."""
    ship_package(docs.sparkSession)
    state_root(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own = [zlib.compress(text.as_buffer(), 1) for text in batch.column("text")]
            names, _ = languages.predict(batch.column("text"))
            columns = [batch.column("label"), batch.column("held"), pa.array(own, pa.binary()), pa.array(names, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "held", "text", "language"])

    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    # texts need no shuffle as long as the labels are few enough to go to them
    known = broadcast_if_small(known.groupBy("doc_id").agg(F.max("label").alias("label")), BROADCAST_LABELS)
    texts = docs.select("doc_id", "text").where("text is not null").join(known, "doc_id")
    texts = texts.select("text", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held"))
    texts = texts.mapInArrow(read, "label int, held boolean, text binary, language string").checkpoint()
    training = texts.where("not held")
    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros((1, len(_WIDTH) * FILTERS)), np.zeros(FILTERS * len(WIDTHS)), 0.0)
    total = F.col("clean") + F.col("toxic")
    counts = _word_counts(training).where(total >= MIN_TEXTS).orderBy(total.desc(), "word").limit(VOCABULARY).toArrow()
    words = counts.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    # drawn towards 0 for words of few texts
    share = [sizes[y] / sum(sizes.values()) for y in (0, 1)]
    clean, toxic = (counts.column(c).to_numpy()[order] / share[y] + PRIOR_TEXTS for y, c in enumerate(("clean", "toxic")))
    words, weights = words[order], _Weights.start(np.log(toxic / clean), seed)
    numbered = _numbered(training, words)
    for epoch in range(epochs):
        _epoch(numbered, len(words), weights, rate * (1 - epoch / epochs))
    model = weights.model(words)
    _calibrate(model, texts.where("held"), languages)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``score`` (0.5 or more: toxic) and the columns ``keep`` of every row of ``docs``.

    Null and empty texts have no word and get the score of the intercept."""
    columns = {"doc_id": F.col(doc_id), **(keep or {})}
    return add_text_columns(docs, text, columns, {"score": T.DoubleType()}, lambda texts: [pa.array(model.score(texts))])


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5."""
    return filter_by_text(docs, text, lambda texts: pa.array(model.score(texts) < 0.5))
