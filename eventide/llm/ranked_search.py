"""Ranked lexical search: the documents with the highest sums of term weights.

Documents are vectors of what each term of the queries adds to their score. In
every partition they are ordered by length and taken in buckets. A query skips a
bucket whose longest vector can't reach its present tenth place (the product of
two lengths bounds that of the vectors). Inside, the largest value of each term
shows which terms a document must have, and who may still get there. The scores
of those that remain are summed exactly, in integers.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField

from eventide.llm.columns import add_columns, ragged
from eventide.session import stage

#: Letters, digits and all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKET = 512
#: Queries that one pass over the documents answers.
QUERIES_AT_ONCE = 2000
#: Longest vectors, which are searched first to tell all tasks what a result must reach.
HEAD = 4 * BUCKET


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, with A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def add_counts(docs: DataFrame, text: str, vocabulary: dict[bytes, int], keep: list[str]) -> DataFrame:
    """``keep`` and ``n_terms``, all terms of a document, and ``places`` and
    ``times``, the numbers and counts of those in the ``vocabulary``."""
    def prepare():
        def compute(texts):
            sizes, places, times, lengths = [], [], [], []
            for text in texts:
                found = terms(text)
                own = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
                sizes.append(len(found))
                lengths.append(len(own))
                places += [p for p, _ in own]
                times += [n for _, n in own]
            return [pa.array(sizes, pa.int64()), ragged(places, lengths, pa.int32()), ragged(times, lengths, pa.int64())]
        return compute

    return add_columns(docs, [text], [
        StructField("n_terms", LongType()), StructField("places", ArrayType(IntegerType(), False)),
        StructField("times", ArrayType(LongType(), False))], prepare, keep)


def add_vectors(counts: DataFrame, weights: np.ndarray, n_docs: int, all_terms: int) -> DataFrame:
    """``key``, ``places``, ``parts`` (of the score, for one occurrence in a query)
    and ``length`` of each document that has a term of the queries."""
    def prepare():
        def compute(sizes, places, times):
            parts, lengths = [], []
            for n, own, tf in zip(sizes, places, times):
                tf = np.array(tf, np.int64)
                relative = 100 - 75 + 75 * n * n_docs // all_terms
                parts.append(weights[own] * (1_000_000_000 * tf // (1000 * tf + 8 * relative)))
                lengths.append(float(np.sqrt(np.square(parts[-1].astype(float)).sum())))
            return [ragged(np.concatenate(parts) if parts else [], [len(p) for p in parts], pa.int64()),
                    pa.array(lengths, pa.float64())]
        return compute

    return add_columns(counts.where(F.size("places") > 0), ["n_terms", "places", "times"],
                       [StructField("parts", ArrayType(LongType(), False)), StructField("length", DoubleType())],
                       prepare, ["key", "places"])


class Best:
    """The ``k`` best documents of each query so far, and what a further one must reach."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = np.maximum(floors, 1), k
        self.scores = [np.zeros(0, np.int64) for _ in floors]
        self.keys = [np.zeros(0, np.int64) for _ in floors]

    def add(self, query: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores = np.concatenate([self.scores[query], scores])
        keys = np.concatenate([self.keys[query], keys])
        order = np.lexsort([keys, -scores])[:self.k]
        self.scores[query], self.keys[query] = scores[order], keys[order]
        if len(order) == self.k:
            self.floors[query] = max(self.floors[query], scores[order[-1]])


def search_bucket(keys: np.ndarray, sizes: np.ndarray, places: np.ndarray, parts: np.ndarray, longest: float,
                  queries: list[tuple[np.ndarray, np.ndarray]], lengths: np.ndarray, best: Best) -> None:
    """Bring the documents of one bucket into ``best``. ``queries`` are pairs of
    term numbers and counts, ``lengths`` those of the queries' vectors."""
    # lengths are rounded, so a little is added to their product
    wanted = np.flatnonzero(lengths * longest * (1 + 1e-9) >= best.floors)
    if not len(wanted):
        return
    order = np.argsort(places, kind="stable")
    rows, parts, places = np.repeat(np.arange(len(keys)), sizes)[order], parts[order], places[order]
    known, starts = np.unique(places, return_index=True)
    ends, most = np.append(starts[1:], len(places)), np.maximum.reduceat(parts, starts)
    for query in wanted:
        own, times = queries[query]
        at = np.searchsorted(known, own)
        here = at < len(known)
        here[here] = known[at[here]] == own[here]
        at, times = at[here], times[here]
        bounds = times * most[at]
        order = np.argsort(-bounds, kind="stable")
        at, times, floor = at[order], times[order], best.floors[query]
        rest = bounds.sum() - np.cumsum(bounds[order])  # what the terms after each can add
        needed = int(np.count_nonzero(rest >= floor)) + 1
        if bounds.sum() < floor:
            continue
        total = np.zeros(len(keys), np.int64)
        for i, (term, n) in enumerate(zip(at, times), 1):
            one = slice(starts[term], ends[term])
            total[rows[one]] += n * parts[one]  # a document has each term once
            if i == needed and not (total + rest[i - 1] >= floor).any():
                break
        found = np.flatnonzero(total >= floor)
        if len(found):
            best.add(query, total[found], keys[found])


def search(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray, k: int) -> DataFrame:
    """``query`` (its number), ``key`` and ``score`` of all documents that may be
    among the ``k`` best of a query: the best of each partition."""
    lengths = np.array([np.sqrt(np.square(n.astype(float)).sum()) for _, n in queries])

    def run(batches):
        best = Best(floors, k)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                key, places, parts, length = batch.slice(start, BUCKET).columns
                search_bucket(key.to_numpy(), np.diff(places.offsets.to_numpy()), places.flatten().to_numpy(),
                              parts.flatten().to_numpy(), length[0].as_py(), queries, lengths, best)
        sizes = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), sizes)),
             pa.array(np.concatenate(best.keys)), pa.array(np.concatenate(best.scores))], names=["query", "key", "score"])

    return vectors.select("key", "places", "parts", "length").mapInArrow(run, "query int, key long, score long")


def rank(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
         item_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item, if above 0:
    ``item``, ``rank`` (from 1; of equal scores the smaller key first), ``key``, ``score``.

    A term that ``df`` of ``N`` documents hold weighs floor(1000 ln((2N+2) / (2df+1))),
    and adds weight * (10^9 tf div (1000 tf + 8m)) for each time it stands in the
    item; m is 25 plus 75 times the document's length over the mean length. Keys are
    integers; documents with a null key count in the statistics but aren't found.
    Equal items are answered once; items or documents without terms have no result.
    """
    spark = docs.sparkSession
    items = stage(spark, items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct(), "items")
    blocks = max(1, math.ceil(items.count() / QUERIES_AT_ONCE))
    results = []
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = rank_block(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
                           [Counter(terms(row.text)) for row in asked], k)
        names = spark.createDataFrame([(i, row.item) for i, row in enumerate(asked)],
                                      f"query int, item {items.schema['item'].dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "query"))
    every = results[0]
    for more in results[1:]:
        every = every.union(more)
    return every.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def rank_block(docs: DataFrame, asked: list[Counter], k: int) -> DataFrame:
    """``query`` (number in ``asked``), ``rank``, ``key`` and ``score``."""
    spark = docs.sparkSession
    asked = asked or [Counter()]
    vocabulary = {term: i for i, term in enumerate(sorted({t for own in asked for t in own}))}
    queries = [(np.array([vocabulary[t] for t in own], np.int64), np.array(list(own.values()), np.int64)) for own in asked]
    counts = stage(spark, add_counts(docs, "text", vocabulary, ["key"]), "term-counts")
    n_docs, all_terms = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for place, df in counts.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    vectors = stage(spark, add_vectors(counts.where("key is not null"), weights, n_docs, all_terms), "vectors")

    longest = vectors.orderBy(F.desc("length")).limit(HEAD)
    floors = np.zeros(len(queries), np.int64)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    for query, score in search(longest, queries, floors, k).withColumn("rank", place).where(
            F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    found = search(vectors.sortWithinPartitions(F.desc("length")), queries, floors, k)
    return found.withColumn("rank", place).where(F.col("rank") <= k)
