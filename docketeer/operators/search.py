"""A ranked full-text index over documentation issues."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, state_root
from ..sources.listings import KEY
from .activity import latest_doc_issues

SATURATION = 1.2  # how soon further occurrences of a term stop adding to the score
LENGTH_WEIGHT = 0.75  # how much a long text lowers the score


def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFKC", text).lower())


def terms(text: Column) -> Column:
    """The runs of letters, numbers and combining marks of a text, in order, whatever their case or width."""
    return F.regexp_extract_all(F.pandas_udf(_folded, "string")(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), F.lit(0))


def build_search_index(issue_listings: DataFrame) -> DataFrame:
    """One row per documentation issue and term of its title or body, with the term's BM25 score there.

    Titles and bodies that are missing count as empty; no term is too common or too short."""
    spark = issue_listings.sparkSession
    ship_package(spark)
    state_root(spark)
    latest = latest_doc_issues(issue_listings, ["title", "body"])
    text = F.concat_ws("\n", "title", "body")
    found = latest.select(*KEY, terms(text).alias("terms")).select(*KEY, F.size("terms").alias("length"), F.explode("terms").alias("term"))
    # texts are read once: the statistics come from the counted terms
    entries = found.groupBy("term", *KEY, "length").agg(F.count("*").alias("occurrences")).checkpoint()
    issues = latest.select(*KEY).agg(F.count("*")).scalar()
    mean = entries.agg(F.sum("occurrences")).scalar() / issues
    holders = entries.groupBy("term").agg(F.count("*").alias("holders"))

    rarity = F.log(1 + (issues - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    score = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + damping)
    return entries.join(holders, "term").select("term", *KEY, "occurrences", score.alias("score"))


def write_search_index(index: DataFrame, folder: str) -> None:
    """Write an index to a new folder, in the order of its terms, so that a search skips most of the files."""
    order = ["term", *KEY]  # the issues of a very common term are spread over several files
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(folder)


def search_issues(index: DataFrame, text: str, k: int = 20) -> DataFrame:
    """The ``k`` issues of a written index that match ``text`` best, with their scores."""
    spark = index.sparkSession
    ship_package(spark)
    asked = spark.createDataFrame([(text,)], "text string").select(F.array_distinct(terms(F.col("text")))).first()[0]
    scores = index.where(F.col("term").isin(*asked)).groupBy(*KEY).agg(F.sum("score").alias("score"))
    return scores.orderBy(F.desc("score"), *KEY).limit(k)
