"""The operators of this package applied to the tables ``documents``, ``labels``, ``embeddings`` and ``benchmark``.

Every query takes ``(spark, folder)``, reads its tables whole and returns one row per document, vector,
sequence or search result.  Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import state_root
from ..tables import read_table
from .bpe import encode_and_decode
from .embedding_dedup import link_embeddings
from .exact_dedup import duplicate_groups
from .language import identify_language, learn_profiles
from .packing import pack_documents
from .quality import score_quality, train_quality
from .ranked_search import ranked_search
from .sharding import place_records, shard_of
from .shingle_join import similar_documents
from .token_cache import read_tokenizer
from .token_files import read_token_files, write_token_files
from .toxicity import score_toxicity, train_toxicity

LOWER_CASE_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: those whose id falls into one of ``parts`` equal parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def power_of_two_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into training sequences of power-of-two length."""
    packed = pack_documents(read_table(spark, root, "documents"), read_tokenizer(LOWER_CASE_TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    held = held_out(3, 1)
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = score_quality(docs, train_quality(docs, labels.where(~held)))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_and_decode(read_table(spark, root, "documents"), read_tokenizer(BYTE_TOKENIZER))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to compressed token files and read back."""
    path = f"{state_root(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, root, "documents"), read_tokenizer(BYTE_TOKENIZER), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held = held_out(4, 2)
    docs = read_table(spark, root, "documents")
    found = identify_language(docs, learn_profiles(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held = held_out(5, 0)
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    known = docs.where(~held)
    model = train_toxicity(known, labels.where(~held), learn_profiles(known))
    return score_toxicity(docs, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document and the row that stays."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return duplicate_groups(read_table(spark, root, "documents"), keep={"text_sha256": digest})


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings with the same label."""
    return link_embeddings(read_table(spark, root, "embeddings"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return similar_documents(read_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one shard more."""
    grown = shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1))
    placed = place_records(read_table(spark, root, "documents"), [1.0] * SHARDS, keep={"grown_shard": grown})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
