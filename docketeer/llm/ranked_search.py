"""Ranked lexical search for many query items at once, with the work that items share done once.

Items in one language have many terms in common, and a document's score for an item is a sum over the
item's terms.  Sums of terms that several items need are therefore mined first: the two parts that most
items have in common become one new part, again and again.  The result is a graph in which every part is
the sum of two others.  For a set of documents each part is added up once, and an item's scores are the
sum of the few parts that are left of it.

Texts are read once: what they say about the items' terms is kept in a compact form, from which first the
statistics of the whole corpus and then the scores follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, state_root
from .text_arrays import text_bytes, text_slices, word_hashes

BEST = 50
ITEMS = 1000  # items searched together; more are searched in further turns
TOGETHER = 512  # documents whose parts are added up at a time
SLICES = 64  # in which an item's candidates are ranked before they meet

# terms consist of ASCII letters and digits and of all characters beyond ASCII
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(column), separator=_OUTSIDE)


class SharedSums:
    """The graph of partial sums for ``items``, each an array of term numbers below ``terms``.

    ``steps`` lists the added parts in order as (new part, part, part); ``parts`` holds what is left of
    each item, one after another, from ``starts`` on."""

    def __init__(self, items: list[np.ndarray], terms: int):
        uses = np.zeros((len(items), terms), bool)
        for row, own in enumerate(items):
            uses[row, own] = True
        shared = np.flatnonzero(uses.sum(axis=0) > 1)
        part = shared.tolist()  # the part that each column of the matrix stands for
        columns = uses[:, shared].astype(np.float32)
        together = columns.T @ columns
        np.fill_diagonal(together, 0)
        left = [set(own.tolist()) for own in items]
        self.steps: list[tuple[int, int, int]] = []
        self.size = terms
        while together.size and together.max() > 1:
            a, b = divmod(int(together.argmax()), len(part))
            both = columns[:, a] * columns[:, b]
            for row in np.flatnonzero(both).tolist():
                left[row] -= {part[a], part[b]}
                left[row].add(self.size)
            self.steps.append((self.size, part[a], part[b]))
            columns[:, a] -= both
            columns[:, b] -= both
            # the new part takes the column of one that no other item needs, if there is one
            spare = next((c for c in (a, b) if not columns[:, c].any()), None)
            if spare is None:
                spare = len(part)
                part.append(0)
                columns = np.column_stack((columns, both))
                together = np.pad(together, ((0, 1), (0, 1)))
            part[spare], columns[:, spare] = self.size, both
            for c in {a, b, spare}:
                together[c] = together[:, c] = columns[:, c] @ columns
                together[c, c] = 0
            self.size += 1
        self.parts = np.array([p for own in left for p in sorted(own)], np.int64)
        self.starts = np.cumsum([0, *map(len, left)])[:-1]
        # parts that need only finished ones are added up together
        level = np.zeros(self.size, np.int64)
        for new, a, b in self.steps:
            level[new] = 1 + max(level[a], level[b])
        steps = np.array(self.steps, np.int64).reshape(-1, 3)
        self.levels = [steps[level[steps[:, 0]] == k] for k in range(1, int(level.max(initial=0)) + 1)]

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sums by item and document; ``values`` holds one row for each term and one column for each document."""
        sums = np.zeros((self.size, values.shape[1]), np.int64)
        sums[: len(values)] = values
        for steps in self.levels:
            sums[steps[:, 0]] = sums[steps[:, 1]] + sums[steps[:, 2]]
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


def _postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and, for the terms in ``known``, their numbers and occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, ends = _terms(batch.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            at = np.flatnonzero(known[place] == hashes)
            row = np.searchsorted(ends, at, "right") - 1
            found, times = np.unique(row * len(known) + place[at], return_counts=True)
            cuts = (4 * np.searchsorted(found, np.arange(batch.num_rows + 1) * len(known))).astype(np.int32)
            packed = lambda x: pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(x.astype(np.int32))])
            columns = [batch.column("doc_id"), pa.array(np.diff(ends)), packed(found % len(known)), packed(times)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(read, "doc_id long, n long, terms binary, times binary")


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document row, term number and occurrences of every posting."""
    terms, ends = text_bytes(batch.column("terms"))
    times, _ = text_bytes(batch.column("times"))
    return np.repeat(np.arange(batch.num_rows), np.diff(ends) // 4), np.frombuffer(terms.tobytes(), np.int32), np.frombuffer(times.tobytes(), np.int32)


def _statistics(postings: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms with repeats, and the documents that hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(terms, np.int64)
        for batch in batches:
            holding += np.bincount(_unpacked(batch)[1], minlength=terms)
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "documents"])

    size = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(terms, np.int64)
    found = postings.select("terms", F.lit(b"").alias("times")).mapInArrow(count, "term long, documents long")
    for row in found.groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
        holding[row.term] = row.documents
    return size[0], size[1], holding


def _best(found: list[np.ndarray], best: int) -> np.ndarray:
    """Of columns (item, score, document, whether it has an id) the ``best`` first ones of each item."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], -rows[3], -rows[1], rows[0]))]
    starts = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - starts < best]


def _search(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """``number``, ``doc_id``, ``score`` for the best documents of each of a bounded number of items."""
    rows = items.orderBy("number").toArrow()
    hashes, ends = _terms(rows.column("text").combine_chunks())
    known, term = np.unique(hashes, return_inverse=True)
    own = [np.unique(term[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    numbers = rows.column("number").to_numpy()[[len(o) > 0 for o in own]]
    own = [o for o in own if len(o)]
    if not own:
        return docs.select(F.lit(0).cast("long").alias("number"), "doc_id", F.lit(0).cast("long").alias("score")).where(F.lit(False))
    postings = _postings(docs, known).checkpoint()
    documents, length, holding = _statistics(postings, len(known))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    sums = SharedSums(own, len(known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, least = np.zeros((4, 0), np.int64), np.ones(len(own), np.int64)
        for batch in (b.slice(k, TOGETHER) for b in batches for k in range(0, b.num_rows, TOGETHER)):
            row, term, times = _unpacked(batch)
            times, norm = times.astype(np.int64), 50 + 50 * batch.column("n").to_numpy() * documents // max(1, length)
            values = np.zeros((len(known), batch.num_rows), np.int64)
            values[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[row]))
            scores = sums.add_up(values)
            item, row = np.nonzero(scores >= least[:, None])
            if len(item):
                ids = batch.column("doc_id")
                new = np.stack((item, scores[item, row], ids.fill_null(0).to_numpy()[row], ids.is_valid().to_numpy(False)[row]))
                top = _best([top, new], best)
                full = np.flatnonzero(np.bincount(top[0], minlength=len(own)) == best)
                least[full] = top[1, np.searchsorted(top[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(numbers[top[0]]), pa.array(top[2], mask=top[3] == 0), pa.array(top[1])], ["number", "doc_id", "score"])

    return postings.mapInArrow(score, "number long, doc_id long, score long")


def ranked_search(
    docs: DataFrame, items: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: the ``best`` documents with a score above 0 for each item.

    Terms are runs of ASCII letters and digits and characters beyond ASCII, A-Z read as a-z.  A term
    counts by its rarity among all documents and, less and less, by its occurrences in a document, which
    weigh more in a short one; all of it in whole numbers, so scores are the same on every run.  Equal
    scores come by ascending document id, missing ids last.  Rows that repeat an item id are one item
    with the terms of all their texts.  Items and documents without a term give no row."""
    spark = docs.sparkSession
    ship_package(spark)
    state_root(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    whole = items.groupBy(F.col(item_id).alias("item_id")).agg(F.array_join(F.array_sort(F.collect_set(item_text)), "\n").alias("text"))
    whole = whole.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    turns = -(-whole.count() // ITEMS)
    turn = F.pmod(F.xxhash64("number"), F.lit(max(1, turns)))
    found = _search(docs, whole.where(turn == 0).select("number", "text"), best)
    for k in range(1, turns):
        found = found.union(_search(docs, whole.where(turn == k).select("number", "text"), best))
    first = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # an item's candidates are ranked in slices before they meet
    part = Window.partitionBy("number", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).orderBy(*first)
    few = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*first))).where(F.col("rank") <= best)
    return ranked.join(whole.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


# The 50 best documents of each row of ``benchmark``, from ``documents``
BENCHMARK_MATCHES_SQL = r"""
with terms as (
  select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from documents
), lengths as (select doc_id, count(*) as n from terms group by doc_id
), totals as (select count(*) as docs, sum(n)::bigint as all_terms from lengths
), wanted as (
  select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from benchmark
), uses as (select doc_id, term, count(*) as tf from terms where term in (select term from wanted) group by all
), weights as (
  select term, floor(1000 * ln((2 * any_value(docs) + 2)::double / (2 * count(*) + 1)))::bigint as w from uses, totals group by term
), scores as (
  select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // all_terms))))::bigint as score
  from wanted join uses using (term) join weights using (term) join lengths using (doc_id), totals
  group by item_id, doc_id
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 50
"""
