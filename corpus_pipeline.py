"""From raw documents to training sequences, in five stages.

Texts in no known language and toxic texts go, then copies and near copies of other texts, and what is
left is cut into token sequences of power-of-two length.  Every stage works on all that the one before
it kept; each result is written as Parquet and read again, so a failed stage starts from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docketeer.llm.exact_dedup import drop_duplicates
from docketeer.llm.language import keep_known_languages, learn_profiles
from docketeer.llm.packing import pack_documents
from docketeer.llm.queries import LOWER_CASE_TOKENIZER
from docketeer.llm.shingle_join import drop_similar
from docketeer.llm.token_cache import read_tokenizer
from docketeer.llm.toxicity import drop_toxic, train_toxicity
from docketeer.session import state_root
from docketeer.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; texts without letters go."""
    return keep_known_languages(docs, learn_profiles(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table ``labels``, finds not toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels"), learn_profiles(docs)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by sharing 75 % of their five-word shingles."""
    return drop_similar(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, each from one document."""
    return pack_documents(docs, read_tokenizer(LOWER_CASE_TOKENIZER))


STAGES = [
    ("language", known_languages),
    ("toxicity", not_toxic),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the sequences.

    Stage results stay in a new folder below the session's shared folder."""
    folder = f"{state_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
