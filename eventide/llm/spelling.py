"""Spelling variants: words that differ by one letter, found in a trie of all words.

The trie is a table of edges. Every word walks through it from its own path with
one edit behind it: a letter left out, or another letter of the trie in its place.
The frontier of such walks advances by one letter per level, as a join with the
edges, until a walk has only one word ahead; both are compared then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stage

#: Letters that words are made of, at least so many of them.
RUN, LEAST_LENGTH = r"[A-Za-zÀ-ÿ]{%d,}", 6
#: Closes every word in the trie; no letter.
END = "."
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LEAST_LENGTH) -> DataFrame:
    """``key`` and ``run``, with A-Z in lower case, for all runs of at least
    ``length`` letters in the texts. A null text has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(RUN % length), F.lit(0))
    return docs.select(F.col(key).alias("key"), F.explode(runs).alias("run"))


def drop_letters(runs: DataFrame, every: int) -> DataFrame:
    """``word``: the runs, of which one in ``every`` lacks a letter.

    Such misspellings are made on purpose and always alike: the checksum of
    key and run picks the runs and the letter.
    """
    check = F.crc32(F.concat(F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary"))
    at = (F.col("check") % F.length("run")).cast("int")
    less = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.withColumn("check", check).select(
        F.when(F.col("check") % every == 0, less).otherwise(F.col("run")).alias("word"))


def count_words(words: DataFrame, length: int = LEAST_LENGTH, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all that are long and frequent enough."""
    return (words.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def near_words(words: DataFrame) -> DataFrame:
    """``a`` and ``b``, in both orders, for all of the distinct ``words`` that differ
    by exactly one inserted, deleted or replaced letter.

    A node of the trie is the hash of its path, so paths with equal hashes would
    share one; what the walks find is compared letter by letter in the end. There
    are at most as many levels as letters that two words have in common at the start.
    """
    spark = words.sparkSession
    letter = lambda text, at: F.substring(text, at + 1, F.lit(1))
    closed = F.concat("word", F.lit(END))
    paths = stage(spark, words.select(closed.alias("word")).select(
        "word", F.posexplode(F.transform(F.sequence(F.lit(0), F.length("word")),
                                         lambda i: F.xxhash64(i, F.substring("word", F.lit(1), i)))).alias("at", "node")),
        "paths")
    # every path but the root is the end of one edge
    steps = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.struct(
        F.xxhash64(i - 1, F.substring("word", F.lit(1), i - 1)).alias("node"), letter("word", i - 1).alias("letter"),
        F.xxhash64(i, F.substring("word", F.lit(1), i)).alias("child"),
        F.col("word").alias("ends")))
    # a node below which there is one word only needs no further steps
    edges = stage(spark, words.select(closed.alias("word")).select(F.explode(steps).alias("edge")).select("edge.*")
                  .groupBy("node", "letter", "child").agg(
                      F.when(F.count("*") == 1, F.min("ends")).alias("ends")), "edges")

    own, then = letter("word", F.col("at")), letter("word", F.col("at") + 1)
    inside = paths.where(F.col("at") < F.length("word") - 1)
    # one of several equal letters in a row is enough to leave out
    out = inside.where((F.col("at") == 0) | (own != letter("word", F.col("at") - 1))).select(
        "word", (F.col("at") + 1).alias("at"), "node")
    # another letter can only stand here if the word's next one follows it
    second = (edges.select(F.col("node").alias("middle"), F.col("letter").alias("next"), F.col("child").alias("to"), "ends")
              .join(edges.select("node", F.col("letter").alias("other"), F.col("child").alias("middle")), "middle")
              .drop("middle"))
    other = (inside.withColumns({"own": own, "next": then}).join(second, ["node", "next"])
             .where("other > own").select("word", (F.col("at") + 2).alias("at"), F.col("to").alias("node"), "ends"))
    walks = stage(spark, out.withColumn("ends", F.lit(None).cast("string")).unionByName(other), "walks")
    found = walks.where("ends is not null")
    while not (going := walks.where("ends is null")).isEmpty():
        walks = stage(spark, going.drop("ends").withColumn("letter", own).join(edges, ["node", "letter"]).select(
            "word", (F.col("at") + 1).alias("at"), F.col("child").alias("node"), "ends"), "walks")
        found = found.union(walks.where("ends is not null"))
    pairs = stage(spark, found.select(F.rtrim("word", F.lit(END)).alias("a"), F.rtrim("ends", F.lit(END)).alias("b"))
                  .where(F.levenshtein("a", "b", 1) == 1).distinct(), "near-words")
    return pairs.union(pairs.select("b", "a")).distinct()


def group_variants(counted: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word of ``counted`` (``word``, ``n``).

    ``form`` is the most frequent near word (of equals the first in code-point
    order), if it is at least ``times`` as frequent as the word, which ``form_n``
    tells; ``root`` is where following the forms ends, the word itself if it has
    none; ``n_near`` counts the near words. An empty table gives an empty one.
    """
    spark = counted.sparkSession
    counted = stage(spark, counted, "words")
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("b"), "n"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("word"))).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    forms = stage(spark, counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # the root of a root, until there is none: twice as far each time
        step = stage(spark, roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                     .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
