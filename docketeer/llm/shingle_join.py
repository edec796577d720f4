"""Documents whose word n-grams overlap, exactly, by T-occurrence search.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a threshold.  A text with
``n`` shingles then shares at least ``threshold * n`` of them with its partner: the required number of
occurrences in the inverted lists of its shingles.  The search follows DivideSkip: a text's short lists
are merged to find candidates, and its long lists are only probed for these by binary search.

At corpus size the same idea runs in two stages:

1. Every text posts a little more than the share of its shingles (in hash order) that may differ.
   Partners then have a known number of these in common, so each text may leave out that many of its
   longest lists, less one, and still meets each partner in a list that is left.  Passages that many
   documents share are long lists and drop out here; what remains joins possible partners into groups.
2. The groups are searched with their whole shingle sets.  Texts that have been linked leave the lists,
   so a group of many near copies costs about one search a text and returns a spanning tree, not all
   pairs.  Groups too large for one task are cut into blocks, and every two blocks are searched together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, state_root
from .forest import merge_links, new_forest, roots_of
from .inverted_lists import PACKED, pack_lists
from .links import connected_components
from .text_arrays import shingle_sets, text_bytes, text_slices, word_hashes
from .token_cache import ranges

PERCENT = 75
WORDS = 5
SPARE = 0.1  # share of a text's shingles posted beyond those that may differ
FLUSH = 500_000  # postings that a task gathers before it sends them on
SALTS = 4  # tasks that share the postings of one shingle
GROUP_SHINGLES = 4_000_000  # shingles searched in one piece
BIT_ROWS = 1 << 20  # rows of 64 bits that mark the documents of all groups at most


def _required(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a text with ``n`` of them shares with any partner at least."""
    return -(-n * percent // 100)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    return shingle_sets(*word_hashes(*text_bytes(batch.column("text"))), size=words)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [(len(s), hashlib.blake2b(s, digest_size=16).digest()) for s in _sets(batch, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.binary())], ["doc_id", "n", "content"]
            )

    return docs.mapInArrow(summarize, "doc_id long, n long, content binary")


def _postings(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """Packed pairs (shingle, document), dealt by shingle into ``parts``; equal sets post once a task."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        shingles, owners, held = [], [], 0

        for batch in text_slices(batches):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), _sets(batch, words)):
                content = hashlib.blake2b(own, digest_size=16).digest()
                if len(own) == 0 or doc_id is None or content in seen:
                    continue
                seen.add(content)
                own = own[: len(own) - _required(len(own), percent) + max(1, int(SPARE * len(own)))]
                shingles.append(own)
                owners.append(np.full(len(own), doc_id, np.int64))
                held += len(own)
            if held >= FLUSH:
                yield pack_lists(shingles, owners, parts)
                shingles, owners, held = [], [], 0
        if held:
            yield pack_lists(shingles, owners, parts)

    return docs.mapInArrow(post, PACKED)


def _repeated(postings: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``length``, ``shingle`` for every posting whose list holds more than one entry.

    Every packed row sends one count for a shingle; the sums go ahead of the packed rows, which are
    dealt out anew and read one at a time, so no task holds a whole list."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in zip(batch.column("part").to_pylist(), batch.column("keys")):
                shingles, counts = np.unique(np.frombuffer(keys.as_buffer(), np.uint64), return_counts=True)
                yield packed(part, shingles, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "shingles", "lengths"))):
                found.setdefault(part, []).append((keys, counts))
        for part, rows in found.items():
            shingles, row = np.unique(np.frombuffer(b"".join(k for k, _ in rows), np.uint64), return_inverse=True)
            sums = np.zeros(len(shingles), np.int64)
            np.add.at(sums, row, np.frombuffer(b"".join(c for _, c in rows), np.int64))
            yield packed(part, shingles[sums > 1], sums[sums > 1])

    def packed(part: int, shingles: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([part], pa.int32()), pa.array([shingles.tobytes()], pa.binary()), pa.array([lengths.astype(np.int64).tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "shingles", "lengths"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for posting, keys, values in zip(batch.column("posting").to_pylist(), batch.column("keys"), batch.column("owners")):
                keys, values = np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(values.as_buffer(), np.int64)
                if not posting:  # the lengths of a part come before its postings
                    shingles, lengths = keys, values
                elif len(shingles):
                    at = np.minimum(np.searchsorted(shingles, keys), len(shingles) - 1)
                    some = np.flatnonzero(shingles[at] == keys)
                    yield pa.RecordBatch.from_arrays([pa.array(values[some]), pa.array(lengths[at[some]]), pa.array(keys[some].view(np.int64))], ["doc_id", "length", "shingle"])

    kind = "part int, shingles binary, lengths binary"
    filled = postings.where("length(keys) > 0")
    lengths = filled.select("part", "keys").mapInArrow(count, kind).repartition(parts, "part").mapInArrow(add, kind)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    copies = lengths.select("part", salts.alias("salt"), F.lit(False).alias("posting"), F.col("shingles").alias("keys"), F.col("lengths").alias("owners"))
    salted = filled.select("part", (F.rand(1) * SALTS).cast("int").alias("salt"), F.lit(True).alias("posting"), "keys", "owners")
    dealt = copies.union(salted).repartition(parts, "part", "salt").sortWithinPartitions("part", "salt", "posting")
    return dealt.select("posting", "keys", "owners").mapInArrow(repeated, "doc_id long, length long, shingle long")


def _list_links(keys: DataFrame) -> DataFrame:
    """Links that join the documents of every list, by way of its smallest document.

    The smallest is a grouped minimum, and the join back to it can be split, so no task needs a whole list."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= FLUSH:
                yield forest(held)
                held, size = [], 0
        if held:
            yield forest(held)

    def forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        a, b = table.column("doc_id").to_numpy(), table.column("smallest").to_numpy()
        ids, rows = np.unique(np.concatenate((a, b)), return_inverse=True)
        links = new_forest(len(ids))
        merge_links(links, rows[: len(a)], rows[len(a) :])
        roots = roots_of(links)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    spread = F.xxhash64("shingle")  # makes both sides of the join shuffle, so that a very long list can be split
    smallest = keys.groupBy("shingle").agg(F.min("doc_id").alias("smallest")).withColumn("spread", spread)
    pairs = keys.withColumn("spread", spread).join(smallest.hint("merge"), ["spread", "shingle"]).where("doc_id != smallest")
    return pairs.select("doc_id", "smallest").mapInArrow(link, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """A spanning tree for each group of sets connected by similarity, as pairs of list positions."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    entries = np.repeat(np.arange(len(sets)), sizes)[order]  # documents by list, ascending in each
    number = np.empty(len(shingles), np.int64)  # the list of each shingle of each document
    number[order] = np.cumsum(np.concatenate(([0], shingles[order][1:] != shingles[order][:-1])))
    lists = int(number.max()) + 1 if len(number) else 0
    own_lists = np.split(number, np.cumsum(sizes)[:-1])
    list_of = number[order]
    free = np.ones(len(sets), bool)

    def index() -> None:
        nonlocal entries, list_of, starts, lengths, places, indexed
        keep = free[entries]
        entries, list_of = entries[keep], list_of[keep]
        lengths = np.bincount(list_of, minlength=lists)
        starts = np.cumsum(lengths) - lengths
        places = list_of * len(sets) + entries  # sorted, for binary search
        indexed = int(free.sum())

    starts = lengths = places = None
    indexed = 0
    index()
    left = indexed
    for seed in range(len(sets)):
        if not free[seed]:
            continue
        free[seed] = False
        left -= 1
        found = [seed]
        while found:
            doc = found.pop()
            own = own_lists[doc]
            # lists hold only documents that were free when they were last built
            own = own[lengths[own] > 0]
            need = int(_required(int(sizes[doc]), percent))
            if len(own) < need:
                continue
            own = own[np.argsort(lengths[own], kind="stable")]
            probed = need // 2
            short, long = own[: len(own) - probed], own[len(own) - probed :]
            merged = np.sort(entries[ranges(starts[short], lengths[short])])
            runs = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1]))) if len(merged) else merged
            shared = np.diff(np.append(runs, len(merged)))
            candidates = merged[runs]
            likely = (shared >= need - probed) & free[candidates]
            candidates, shared = candidates[likely], shared[likely]
            if len(candidates) == 0:
                continue
            for some in range(0, len(candidates), 4096):
                part = candidates[some : some + 4096]
                wanted = long[:, None] * len(sets) + part
                at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
                shared[some : some + 4096] += (places[at] == wanted).sum(axis=0)
            for other in candidates[shared * (100 + percent) >= percent * (sizes[doc] + sizes[candidates])].tolist():
                free[other] = False
                left -= 1
                found.append(other)
                yield doc, other
            if left < indexed // 2:
                index()


def _likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Every row of ``docs`` whose ``doc_id`` is in ``ids``, and few others, without a shuffle of ``docs``.

    Each id sets one bit of a table of bounded size that all tasks get; the more ids, the more other rows stay."""
    row = F.pmod(F.xxhash64("doc_id"), F.lit(BIT_ROWS)).alias("row")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))").alias("bit")
    marks = ids.select(row, bit).groupBy("row").agg(F.bit_or("bit").alias("bits"))
    return docs.select("*", row, bit).join(F.broadcast(marks), "row").where("bits & bit != 0").select(docs.columns)


def _search(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the documents of each group (``node``, ``component``, ``n``)."""
    sizes = groups.groupBy("component").agg(F.sum("n").alias("total"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("total") * 2 / GROUP_SHINGLES).cast("int")).checkpoint()
    bins = int((sizes.agg(F.sum("total")).first()[0] or 0) * 2 // GROUP_SHINGLES) + 1
    bins = max(bins, docs.sparkSession.sparkContext.defaultParallelism * 4)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    tasks = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("component"), F.lit(bins)))).otherwise(pairs)
    placed = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), tasks.alias("tasks"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("tasks"), batch.column("doc_id"), pa.array([s.tobytes() for s in _sets(batch, words)], pa.binary())], ["tasks", "doc_id", "shingles"]
            )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        found = list(linked_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")], percent))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    # most texts are in no group and stay where they are
    grouped = _likely_rows(docs, groups.select(F.col("node").alias("doc_id")))
    sets = grouped.join(placed, "doc_id").select("tasks", "doc_id", "text").mapInArrow(read, "tasks array<long>, doc_id long, shingles binary")
    return sets.select(F.explode("tasks").alias("task"), "doc_id", "shingles").groupBy("task").applyInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A-Z count as a-z; words are runs of characters other than ASCII white space.  A text with fewer than
    ``words`` words has one shingle, its whole sequence; a text without words has none and no link.
    ``component_id`` is the smallest document id reachable by links.  Rows that repeat an id are linked
    with each other only if their texts are similar to a common partner; rows without an id have none."""
    spark = docs.sparkSession
    ship_package(spark)
    state_root(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    summary = _summaries(docs, words).checkpoint()
    # documents with equal sets are one class, known by its smallest id
    spread = F.xxhash64("content")
    classes = summary.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("first")).withColumn("spread", spread)
    members = summary.withColumn("spread", spread).join(classes, ["spread", "content"], "left")
    members = members.select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")).checkpoint()

    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    repeated = _repeated(_postings(docs, words, percent, parts), parts)
    needed = F.greatest(F.lit(1), F.floor(F.lit(SPARE) * F.ceil(F.col("n") * percent / 100))).cast("int")
    # documents with postings have an id; saying so gives both uses of the lists one plan, so that they are gathered once
    keys = (
        repeated.join(members.where("first is not null"), "doc_id")
        .groupBy("first", "n")
        .agg(F.sort_array(F.collect_set(F.struct("length", "shingle"))).alias("lists"))
        .withColumn("kept", F.size("lists") - needed + 1)
        .where("kept > 0")
        .select(F.explode(F.slice("lists", F.lit(1), F.col("kept"))).alias("list"), "first")
        .select("list.shingle", F.col("first").alias("doc_id"))
    )
    groups = connected_components(_list_links(keys))
    groups = groups.join(members.select(F.col("doc_id").alias("node"), "n").dropDuplicates(["node"]), "node").checkpoint()
    components = connected_components(_search(docs, groups, words, percent))
    return members.join(components, F.col("first") == F.col("node"), "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The rows of ``docs`` without those that are linked to one with a smaller ``doc_id``.

    Rows without an id or without words stay."""
    gone = similar_documents(docs, percent, words).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
