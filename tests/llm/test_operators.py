"""Each operator against a brute-force version or the public library, on small made-up rows with nulls,
empty and long texts, ties, repeated rows and extra columns of any name."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketeer.llm import bpe, embedding_dedup, exact_dedup, inverted_lists, language, packing, quality, shingle_join, token_cache, token_files, toxicity
from docketeer.session import state_root

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo".split() for b in "d k l m n r s t".split()]
BYTE, FOLDED = "byte_bpe_50k.json", "word_bpe_49k.json"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


LONG = prose(1, 30_000)
ODD_TEXTS = [None, "", " ", "\n\n", "a", "It's  two   spaces,\t\n tabs", "naïve É café", "<|endoftext|> x<|endoftext|>", "日本語 text", "😀", LONG, LONG, prose(2, 60), prose(2, 60)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x", 0.5, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, score double, `row` long")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def components(ids, linked):
    """Smallest id reachable by links, by repeated passes over all pairs."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if found[a] > found[b] and linked(a, b):
                    found[a], changed = found[b], True
    return found


def test_equal_texts_share_an_identity(odd_docs, no_docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(odd_docs).collect()}
    texts = [t or "" for t in ODD_TEXTS]
    last = {t: i for i, t in enumerate(texts)}
    assert got == {i: (last[t], texts.count(t), last[t] == i) for i, t in enumerate(texts)}
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == set(last.values())
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_rows_that_share_an_id(spark):
    rows = [(7, "X"), (7, "Y"), (9, "Y"), (None, "Y"), (None, "Z"), (8, "W"), (8, "W"), (5, None), (6, "")]  # made up
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, `a.b` int")
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "Z"), (6, ""), (7, "X"), (8, "W"), (9, "Y")]


def test_blocks_are_named_by_content(spark):
    # made-up texts of many short blocks: equal, different in the last block, different in length
    texts = ["abcdefghij" * 3, "abcdefghij" * 3, "abcdefghij" * 2 + "abcdefghiX", "abcdefghij" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = exact_dedup.text_identities(docs, keep={"doc_id": F.col("doc_id")}, block=4).collect()
    names = {r.doc_id: (r.blocks, r.name) for r in rows}
    assert names[0] == names[1] and len(set(names.values())) == 3


@pytest.mark.parametrize("name", [BYTE, FOLDED])
def test_cached_encoding_equals_the_library(name):
    tokenizer = token_cache.read_tokenizer(name)
    draw = random.Random(5)
    parts = [" ", "\n", "a", "B", "'s", ".", ",", "é", "1", " ", "\t", "Ω", "İ", "<|endoftext|>", "́", "word"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(3000)]
    want = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    coders = [token_cache.library_encoder(tokenizer, max_words=50)] + ([bpe._Coder(tokenizer)] if name == BYTE else [])
    for coder in coders:
        ids, lengths = coder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


def test_a_batch_looks_up_each_different_word_once():
    seen = []

    class Counted(token_cache._Numbers):
        def __getitem__(self, word):
            seen.append(word)
            return super().__getitem__(word)

    encoder = token_cache.WordwiseEncoder(lambda pieces: (np.arange(len(pieces), dtype=np.int32), np.ones(len(pieces), np.int64)))
    encoder._numbers = Counted()
    assert encoder.encode(["a b b c", "a b c c"])[1].tolist() == [4, 4]
    assert seen.count("b") == seen.count("c") == 1


def test_ids_decode_to_the_text(odd_docs):
    rows = {r.doc_id: r for r in bpe.encode_and_decode(odd_docs, token_cache.read_tokenizer(BYTE)).collect()}
    assert {i: r.decoded for i, r in rows.items()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_sequences_hold_every_token_once(odd_docs, no_docs):
    tokenizer = token_cache.read_tokenizer(FOLDED)
    library = Tokenizer.from_str(tokenizer)
    rows = packing.pack_documents(odd_docs, tokenizer, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(x for _, _, x in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(n <= 64 and n & (n - 1) == 0 and len(x) == 4 * n for _, n, x in own)
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_sequences_are_grouped_by_length(spark, scratch_dir):
    docs = spark.createDataFrame([(0, "a " * 126), (1, LONG)], "doc_id long, text string")  # 126 and the end: one of each length
    packed = packing.pack_documents(docs, token_cache.read_tokenizer(FOLDED), longest=64)
    buckets = packed.groupBy(F.spark_partition_id().alias("bucket")).agg(F.collect_set("length").alias("lengths")).collect()
    assert all(len(b.lengths) == 1 for b in buckets)
    assert {n for b in buckets for n in b.lengths} == {1, 2, 4, 8, 16, 32, 64}
    assert sum(b.lengths == [64] for b in buckets) > 1
    path = os.path.join(scratch_dir, "sequences")
    packing.write_by_length(packed, path)
    counts = lambda rows: {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    assert counts(spark.read.parquet(path)) == counts(packed)
    assert {f"length={n}" for n in counts(packed)} == {name for name in os.listdir(path) if "=" in name}


@pytest.mark.parametrize("size", [1, 15, 17, 16_385, 70_000])
def test_segments_decode_to_their_ids(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 50_000
    segment = token_files.encode_segment(ids)
    assert (token_files.decode_segment(segment, size) == ids).all()
    damaged = bytearray(segment["checksums"])
    damaged[0] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_segment(segment | {"checksums": bytes(damaged)}, size)


def test_token_files_read_back(spark, odd_docs, scratch_dir):
    tokenizer = token_cache.read_tokenizer(BYTE)
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(odd_docs.repartition(3), tokenizer, path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = np.array(Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_similar_documents_equal_all_pairs(spark):
    # made-up families of texts with a few changed words, one passage shared by all, and odd rows
    texts = {0: None, 1: "", 2: "one two", 3: "ONE two", 4: LONG}
    for family in range(6):
        for copy in range(4):
            words = (prose(family, 80) + " " + prose(99, 20)).split()
            words[copy * 7], words[40] = f"new{copy}", f"other{copy // 2}"
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    want = components(list(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in texts}


def test_long_lists_stay_spread_over_tasks(spark):
    docs = spark.createDataFrame([(i, prose(99, 40) + " " + prose(i, 5)) for i in range(60)], "doc_id long, text string").repartition(6)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repeated = shingle_join._repeated(shingle_join._postings(docs, 5, 75, 4), 4)
        rows = repeated.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    lists = {}
    for r in rows:
        lists.setdefault(r.shingle, []).append(r)
    assert all(r.length == len(own) == len({x.doc_id for x in own}) for own in lists.values() for r in own)
    longest = max(lists.values(), key=len)
    assert len(longest) >= 50 and len({r.task for r in longest}) > 1


def test_texts_outside_all_groups_are_not_shuffled(spark):
    docs = spark.range(-1000, 1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    ids = docs.where("doc_id % 100 = 0").select("doc_id")
    kept = shingle_join._likely_rows(docs.union(docs), ids)
    assert kept.columns == docs.columns
    found = [r.doc_id for r in kept.collect()]
    assert all(found.count(r.doc_id) == 2 for r in ids.collect()) and len(found) < 50
    assert shingle_join._likely_rows(docs, ids.limit(0)).count() == 0


def test_lists_are_gathered_once(spark, monkeypatch, capsys):
    def explain(links):
        links.explain()
        raise StopIteration

    monkeypatch.setattr(shingle_join, "connected_components", explain)
    docs = spark.createDataFrame([(i, prose(99, 40) + " " + prose(i, 5)) for i in range(6)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with pytest.raises(StopIteration):
            shingle_join.similar_documents(docs)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert capsys.readouterr().out.count("partial_collect_set(") == 1


def test_embedding_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(6, 16))
    vectors = [(base[i % 6] + draw.normal(scale=0.06, size=16)).tolist() for i in range(60)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [1e-200] * 16, [2.0, 1.0]]
    labels = [i % 2 for i in range(len(vectors))]
    labels[5] = None
    rows = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int")

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        if a == b or labels[a] is None or labels[a] != labels[b] or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return (x / np.abs(x).max()) @ (y / np.abs(y).max()) / np.linalg.norm(x / np.abs(x).max()) / np.linalg.norm(y / np.abs(y).max()) >= 0.98

    ids = list(range(len(vectors)))
    want = components(ids, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_embeddings(rows, tile=8).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids), want[i], want[i] == i) for i in ids}


def test_owners_of_a_long_list_are_all_connected(monkeypatch):
    monkeypatch.setattr(inverted_lists, "COMPARED", 3)
    keys, owners = np.array([5, 5, 5, 5, 5, 7, 7, 9], np.uint64), np.array([1, 2, 3, 4, 1, 8, 9, 4])
    links = inverted_lists.list_forest(keys, owners, np.arange(8, dtype=np.uint64), lambda differing: differing > 100)
    assert sorted(zip(*(links.column(c).to_pylist() for c in "ab"))) == [(2, 1), (3, 1), (4, 1)]


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_languages_of_documents_not_learned_from(labelled, odd_docs, no_docs):
    docs, _ = labelled
    profiles = language.learn_profiles(docs.where("doc_id % 4 != 0"))
    held = language.identify_language(docs.where("doc_id % 4 = 0"), profiles, keep={"lang": F.col("lang")})
    assert held.where("lang = lang_pred").count() >= 0.96 * held.count()
    found = {r.doc_id: r.lang_pred for r in language.identify_language(odd_docs, profiles).collect()}
    assert [i for i, name in found.items() if name == "und"] == [0, 1, 2, 3, 9]
    kept = language.keep_known_languages(odd_docs, profiles)
    assert kept.columns == odd_docs.columns and not {r.doc_id for r in kept.collect()} & {0, 1, 2, 3, 9}
    assert {r.lang_pred for r in language.identify_language(odd_docs, language.learn_profiles(no_docs.withColumn("lang", F.lit("x")))).collect()} == {"und"}


def test_quality_of_documents_not_learned_from(labelled, odd_docs):
    docs, labels = labelled
    model = quality.train_quality(docs, labels.where("doc_id % 3 != 0"))
    held = quality.score_quality(docs, model).join(labels.where("doc_id % 3 = 0 and quality is not null"), "doc_id")
    assert held.where("(score >= 0.5) = (quality = 1)").count() >= 0.95 * held.count()
    assert quality.score_quality(odd_docs, model).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert quality.train_quality(docs, labels.limit(0)).bias == 0


def test_insults_decide_toxicity(labelled, odd_docs):
    docs, labels = labelled
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 5 != 0"), language.learn_profiles(docs))
    scored = toxicity.score_toxicity(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id")
    assert scored.where("toxic = 0 and score < 0.5").count() >= 0.97 * scored.where("toxic = 0").count()
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() >= 0.93 * scored.count()
    assert toxicity.score_toxicity(odd_docs, model).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns


def test_a_long_text_gives_training_a_bounded_number_of_its_windows():
    words = np.random.default_rng(1).integers(1, 1 << 60, 100_000).astype(np.uint64)
    windows = list(zip(words.tolist(), words[1:].tolist(), words[2:].tolist()))
    pieces = toxicity._bounded(words)
    assert 0.99 * toxicity.PIECE_WORDS < max(map(len, pieces)) <= toxicity.PIECE_WORDS
    assert [w for p in pieces for w in zip(p.tolist(), p[1:].tolist(), p[2:].tolist())] == windows
    assert len(toxicity._bounded(words[:8000])) == 1 and np.array_equal(toxicity._bounded(words[:8000])[0], words[:8000])


def test_training_stores_less_than_the_labelled_texts(spark):
    docs = spark.createDataFrame([(i, prose(i, 2000)) for i in range(100)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as toxic")
    folder = state_root(spark).removeprefix("file:")
    stored = lambda: sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)
    languages, before = language.learn_profiles(docs.selectExpr("text", "'en' as lang")), stored()
    toxicity.train_toxicity(docs, labels, languages, epochs=1)
    assert 0 < stored() - before < docs.selectExpr("sum(length(text))").first()[0]


def test_every_labelled_text_trains_toxicity(spark):
    rows = [(i, f"plain words {'mild' if i % 2 else 'harsh'}{i // 2 % 600}") for i in range(12_000)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as toxic")
    model = toxicity.train_toxicity(docs, labels, language.learn_profiles(docs.selectExpr("text", "'en' as lang")))
    assert len(model.words) > 1000  # each of 1,200 words stands in ten texts, so in a third of all texts most would be too rare
