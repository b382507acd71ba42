"""The text jobs over a folder of tables, with production settings.

Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (near_dup, outliers, packing, page_text, pieces, quality, ranked_search,
                          spelling, surrogates, token_counts, toxicity, vector_search)

#: Key for surrogates where no PRIVATE_DATA_KEY is set.
DEFAULT_KEY = "eventide"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def private_key() -> str:
    return os.environ.get("PRIVATE_DATA_KEY", DEFAULT_KEY)


def held_out(folds: int, fold: int) -> F.Column:
    """Documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dup.near_duplicates(table(spark, folder, "documents")).drop("text_hash", "group")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four of five labelled folds."""
    docs, held = table(spark, folder, "documents"), held_out(5, 0)
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_private_data(docs, private_key())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether its statistics are in order."""
    return outliers.judge_documents(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from three of four labelled folds."""
    docs, held = table(spark, folder, "documents"), held_out(4, 2)
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(~held))
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
                                     keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > 1024)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them, and
    the bytes of the text that the pieces cover."""
    found = pieces.encode_pieces(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("covered_bytes"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every frequent word, after one run of letters in 199 has
    lost a letter, so that there are misspellings to find."""
    runs = spelling.letter_runs(table(spark, folder, "documents"))
    return spelling.group_variants(spelling.count_words(spelling.drop_letters(runs, 199)))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
