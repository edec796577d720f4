"""Checksums, digests and positions of the document queries against the tokenizers library and hashlib."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketeer.llm import queries

TEXTS = {3: "Plain words, twice: plain words.", 5: None, 8: "", 9: "日本語 émoji 🙂\n\ttabs", 12: "Plain words, twice: plain words.", 40: "long " * 3000, 41: " "}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    return root


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {doc: tokenizer.encode(text or "", add_special_tokens=False).ids for doc, text in TEXTS.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoded_documents(spark, folder):
    tokenizer, ids = library(queries.BYTE_TOKENIZER)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(doc, len(x), sha(",".join(map(str, x))), sha(tokenizer.decode(x, skip_special_tokens=False))) for doc, x in ids.items()}
    assert {tuple(r) for r in queries.encoded_documents(spark, folder).collect()} == expected


def test_token_file_documents(spark, folder):
    _, ids = library(queries.BYTE_TOKENIZER)
    expected, start = set(), 0
    for doc, x in sorted(ids.items()):
        expected.add((doc, start, len(x) + 1, crc([*x, 0])))
        start += len(x) + 1
    assert {tuple(r) for r in queries.token_file_documents(spark, folder).collect()} == expected


def test_sequences(spark, folder):
    _, ids = library(queries.LOWER_CASE_TOKENIZER)
    rows = queries.power_of_two_sequences(spark, folder).orderBy("doc_id", "start").collect()
    reached = dict.fromkeys(TEXTS, 0)
    for r in rows:
        whole = [*ids[r.doc_id], 1]
        assert (r.start, r.doc_tokens, r.offset) == (reached[r.doc_id], len(whole), 0)
        assert r.ids_crc32 == crc(whole[r.start : r.start + r.length])
        reached[r.doc_id] += r.length
    assert reached == {doc: len(x) + 1 for doc, x in ids.items()}
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_exact_duplicates(spark, folder):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_duplicates(spark, folder).collect()}
    for doc, text in TEXTS.items():
        same = [other for other, x in TEXTS.items() if (x or "") == (text or "")]
        assert found[doc] == (max(same), len(same), doc == max(same), hashlib.sha256((text or "").encode()).hexdigest())


def test_documents_kept_from_training(spark):
    rows = spark.range(200).select(F.col("id").alias("doc_id")).select("doc_id", queries.held_out(3, 1).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
