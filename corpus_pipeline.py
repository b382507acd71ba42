"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and returns documents
with the same columns; the last returns pieces of training sequences. ``run``
writes every stage's result to the shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import near_dup, outliers, packing, quality, queries, surrogates
from eventide.session import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that most of their nearest labelled neighbours call good."""
    model = quality.fit_quality(queries.table(spark, sf_dir, "documents"), queries.table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, name="_quality").where("_quality >= 0.7").select(*docs.columns)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose statistics are in order for their language and source."""
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))  # equal rows are judged alike
    rejected = outliers.judge_documents(rows, keep=["_row"]).where(~F.col("kept")).select("_row").distinct()
    return rows.join(rejected, "_row", "left_anti").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share at least 80 % of
    their shingles, and all without words."""
    return near_dup.keep_distinct(docs, percent=80)


def hide_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_private_data(docs, queries.private_key()).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [("quality classifier", keep_good), ("quality rules", keep_regular), ("near duplicates", keep_distinct),
          ("private data", hide_private), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
