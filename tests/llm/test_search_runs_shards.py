"""Ranked search, periodic runs and sharding against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from docketeer.llm import periodic_runs, queries, ranked_search, sharding

# made-up texts: missing, empty, repeated, without words, with marks inside and with a very long one
TEXTS = [None, "", " \n", "a", "a a a a a a", "ab ab ab ab ab ab", "x y x y x y x y z", "The the. the-THE é É 東京 東京 1 1", "no run here", "no run here", "w " * 30_000]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)] + [(None, "lost id", 0.1)], "doc_id long, text string, score double")


def runs_of(words):
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_random_words():
    draw = np.random.default_rng(3)
    for _ in range(300):
        docs = []
        for size in draw.integers(0, 70, draw.integers(1, 7)):
            words = draw.integers(0, draw.integers(1, 5), size)
            if size and draw.random() < 0.6:
                a = draw.integers(0, size)
                words = words[np.where(np.arange(size) < a, np.arange(size), a + (np.arange(size) - a) % draw.integers(1, 1 + max(1, (size - a) // 3)))]
            docs.append(words)
        offsets = np.cumsum([0, *map(len, docs)])
        want = sorted(((s + o, n, p) for d, o in zip(docs, offsets.tolist()) for s, n, p in runs_of(d.tolist())), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in periodic_runs.find_runs(np.concatenate(docs), offsets).tolist()] == want


def test_runs_and_collapsed_texts(texts):
    rows = periodic_runs.periodic_runs(texts, keep={"score": F.col("score")}).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        words = ("lost id" if row.doc_id is None else TEXTS[row.doc_id] or "").split()
        runs = [tuple(r) for r in row.runs]
        if len(words) < 100:
            assert runs == runs_of(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(r) for r in rows[TEXTS.index("w " * 30_000)].runs] == [(0, 30_000, 1)]
    assert periodic_runs.periodic_runs(texts.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_its_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as select * from '{root}/{name}.parquet'")
    if con.execute("select count(*) - count(distinct doc_id) from documents").fetchone()[0]:
        pytest.skip("the SQL adds up rows that share an id")
    want = con.execute(ranked_search.BENCHMARK_MATCHES_SQL).fetchall()
    assert sorted(map(tuple, queries.benchmark_matches(spark, root).collect())) == sorted(want)


def test_search_of_odd_rows(spark, texts, monkeypatch):
    items = spark.createDataFrame([(1, "the é"), (1, "THE é"), (2, None), (3, "..."), (4, "東京 a"), (None, "run here"), (5, "nowhere")], "item_id long, text string")
    found = {}
    for r in ranked_search.ranked_search(texts, items, best=2).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id))
    # rare terms weigh more than a term that fills a text
    assert {k: sorted(v) for k, v in found.items()} == {1: [(1, 7)], 4: [(1, 7), (2, 4)], None: [(1, 8), (2, 9)]}
    assert ranked_search.ranked_search(texts.limit(0), items).count() == 0
    assert ranked_search.ranked_search(texts, items.limit(0)).count() == 0
    whole = sorted(map(str, ranked_search.ranked_search(texts, items).collect()))
    monkeypatch.setattr(ranked_search, "ITEMS", 2)  # items in several turns
    assert sorted(map(str, ranked_search.ranked_search(texts, items).collect())) == whole


def test_shared_sums_equal_plain_sums():
    draw = np.random.default_rng(2)
    items = [np.unique(draw.zipf(1.4, 30) % 80) for _ in range(40)]
    sums = ranked_search.SharedSums(items, 80)
    values = draw.integers(0, 1000, (80, 7))
    assert (sums.add_up(values) == np.stack([values[i].sum(axis=0) for i in items])).all()
    assert len(sums.steps) + len(sums.parts) < sum(map(len, items)) * 0.7
    assert max(Counter(p for _, a, b in sums.steps for p in (a, b)).values()) >= 2


def test_shards_number_their_rows_and_grow_without_moves(spark, texts):
    weights = [1.0, 2.0, 1.0]
    many = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shards"))
    # a made-up hot key: very many equal rows and different texts under one id
    hot = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).alias("text"), F.lit(1).alias("shards"))
    docs = many.unionByName(hot).unionByName(texts.select("doc_id", "text", F.lit(2).alias("shards")))
    grown = sharding.shard_of(F.col("doc_id"), [*weights, 1.0])
    rows = sharding.place_records(docs, weights, keep={"grown": grown}).collect()
    assert len(rows) == 33_000 + len(TEXTS) + 1
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown in (r.shard, 3) for r in rows)
    with_id = [r for r in rows if r.doc_id is not None]
    share = Counter(r.shard for r in with_id)
    assert abs(share[1] / len(with_id) - 0.5) < 0.02 and abs(share[0] / len(with_id) - 0.25) < 0.02
    assert abs(sum(r.grown == 3 for r in with_id) / len(with_id) - 0.2) < 0.02
    texts_of = {(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert texts_of <= {(r.doc_id, r.size, r.text_crc32) for r in rows}
    assert sharding.place_records(texts.limit(0), weights).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), [1.0, 0.0])


def test_shards_as_files(spark, texts, scratch_dir):
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(texts, path, [1.0] * 4, files=2)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.drop("shard").collect())) == sorted(map(str, texts.collect()))
    assert back.where(F.col("shard") != sharding.shard_of(F.col("doc_id"), [1.0] * 4)).count() == 0
