"""Documents whose statistics are unlike those of their language and source.

Each document is a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate finds the centre and spread
of the half of documents that lie closest together, so that junk doesn't move
them. Documents too far from the centre, in Mahalanobis distance, are outliers.

Few documents don't tell how a source scatters. Every source therefore counts as
if some documents like those of its language had been added, and every language as
if some like all others had: the fewer it has itself, the more these weigh.

The estimate is refined in steps over all rows. Every step is a grouped
aggregation with partial sums, so a source of any size is spread over all tasks.
Rows meet the estimates, one row per source, in a join that sends those to every
task while they are small, and else splits large sources.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from eventide.llm.text_stats import add_text_counts
from eventide.session import stage

#: Least spread of each statistic. Most documents have no symbols or repeats at
#: all, and without it the smallest amount would count as far away.
STATISTICS = {"word_length": 0.12, "symbols": 0.07, "repeated": 0.07, "repeated_lines": 0.07, "capitals": 0.07}


def statistics() -> dict[str, F.Column]:
    """Transformed statistics: logarithm of a length, and for shares the arcsine
    of the root, whose scatter hardly depends on the share. A few typical words
    are added to each text, which keeps short ones from looking extreme."""
    def share(part: str, whole: str, usual: float, weight: float) -> F.Column:
        return F.asin(F.sqrt((F.col(part) + usual * weight) / (F.col(whole) + weight)))

    return {"word_length": F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
            "symbols": share("n_symbols", "word_chars", 0.001, 100),
            "repeated": share("n_repeat_words", "n_words", 0.005, 50),
            "repeated_lines": share("n_dup_lines", "n_words", 0.001, 50),
            "capitals": share("n_upper", "word_chars", 0.03, 100)}


def _distance(size: int) -> F.Column:
    """Squared Mahalanobis distance of ``x``: the length of the vector that the
    group's ``whiten`` makes of its difference from ``centre``."""
    diff = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum(F.pow(sum(F.col("whiten")[i * size + j] * diff[j] for j in range(i + 1)), F.lit(2.0))
               for i in range(size))


def _estimate(rows: DataFrame, floor: Sequence[float], share: float, added: float) -> DataFrame:
    """Centre and whitening matrix per ``group`` and ``parent`` from sums over
    its rows, with ``added`` rows like those of the parent."""
    p = len(floor)
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    groups = rows.groupBy("group", "parent").agg(
        F.count("*").cast("double").alias("n"), *(F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(p)),
        *(F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}_{j}") for i, j in pairs))

    def gather(parts: DataFrame, by: str) -> DataFrame:
        """Size, means and covariances of the union of ``parts``."""
        part = lambda c: F.sum(F.col("n") * c)
        sums = parts.groupBy(by).agg(
            F.sum("n").alias("n"), *(part(F.col(f"m{i}")).alias(f"s{i}") for i in range(p)),
            *(part(F.col(f"c{i}_{j}") + F.col(f"m{i}") * F.col(f"m{j}")).alias(f"q{i}_{j}") for i, j in pairs))
        mean = lambda i: F.col(f"s{i}") / F.col("n")
        return sums.select(by, "n", *(mean(i).alias(f"m{i}") for i in range(p)),
                           *((F.col(f"q{i}_{j}") / F.col("n") - mean(i) * mean(j)).alias(f"c{i}_{j}") for i, j in pairs))

    def add(few: DataFrame, many: DataFrame, by: str) -> DataFrame:
        """``few`` with ``added`` rows like those of ``many``."""
        names = [f"m{i}" for i in range(p)] + [f"c{i}_{j}" for i, j in pairs]
        usual = many.select(by, *(F.col(c).alias(f"_{c}") for c in names))
        n = F.col("n")
        own = {"m": n, "c": F.greatest(n - (p + 1), F.lit(0.0))}  # fewer rows have no scatter of their own
        return few.join(usual, by).select(*(c for c in few.columns if c not in names), *(
            ((own[c[0]] * F.col(c) + added * F.col(f"_{c}")) / (own[c[0]] + added)).alias(c) for c in names))

    parents = gather(groups, "parent").withColumn("all", F.lit(0))
    model = add(groups, add(parents, gather(parents, "all"), "all"), "parent").select(
        "group", "parent", F.array(*(f"m{i}" for i in range(p))).alias("centre"),
        F.array(*(f"c{i}_{j}" for i, j in pairs)).alias("spread"))
    doubles = ArrayType(DoubleType())
    factor = spread_factor(share, p)

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for spread in batch["spread"]:
                cov = np.zeros((p, p))
                for (i, j), value in zip(pairs, spread):
                    cov[i, j] = cov[j, i] = value
                # the closest share of normal values scatters less than all do
                cov = cov * factor + np.diag(np.square(floor))
                out.append(np.linalg.inv(np.linalg.cholesky(cov)).ravel().tolist())
            yield pd.DataFrame({"group": batch["group"], "centre": batch["centre"], "whiten": out})

    schema = StructType([groups.schema["group"], StructField("centre", doubles), StructField("whiten", doubles)])
    return model.drop("parent").mapInPandas(invert, schema)


def farthest(size: int, lost: float) -> float:
    """The squared distance that a share ``lost`` of normal vectors exceeds."""
    def beyond(x: float) -> float:  # chi-squared distribution
        start = 2 - size % 2
        out = math.exp(-x / 2) if start == 2 else math.erfc(math.sqrt(x / 2))
        return out + sum((x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1) for k in range(start, size, 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) > lost else (low, middle)
    return high


def spread_factor(share: float, size: int) -> float:
    """How much wider normal values scatter than their closest ``share``."""
    if share >= 1:
        return 1.0
    draws = np.sort(np.square(np.random.default_rng(0).standard_normal((100_000, size))).sum(axis=1))
    return size / draws[:int(share * len(draws))].mean()


def robust_distances(rows: DataFrame, floor: Sequence[float], share: float = 0.6, steps: int = 4,
                     added: float = 50.0) -> DataFrame:
    """``rows`` (with ``group``, its ``parent`` and the vector ``x``) with
    ``distance``, the squared distance from the robust centre of the group.

    Starts from the medians and repeats: take the ``share`` of rows closest to the
    centre, estimate again from them.
    """
    spark, p = rows.sparkSession, len(floor)
    middle = rows.groupBy("group").agg(
        F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(p))).alias("centre"))
    unit = F.array(*(F.lit(1.0 / floor[i] if i == j else 0.0) for i in range(p) for j in range(p)))
    model = stage(spark, middle.withColumn("whiten", unit), "centres")
    for _ in range(steps):
        limit = (rows.join(model, "group").groupBy("group")
                 .agg(F.percentile_approx(_distance(p), share, 1000).alias("limit")))
        limits = stage(spark, limit.join(model, "group"), "limits")
        near = rows.join(limits, "group").where(_distance(p) <= F.col("limit"))
        model = stage(spark, _estimate(near, floor, share, added), "centres")
    return rows.join(model, "group").withColumn("distance", _distance(p)).drop("centre", "whiten")


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    keep: Sequence[str] = ("doc_id",), lost: float = 1e-6) -> DataFrame:
    """``keep`` with the counts of each whole text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of them repeated.
    ``kept``: neither that nor an outlier of its language and source, which lies
    farther out than all but a share ``lost`` of normally distributed documents.
    Null languages and sources are groups of their own. Repeated rows are judged
    alike and all come back. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # JSON tells a null from any text
    group = lambda *c: F.to_json(F.array(*(F.col(x).cast("string") for x in c)))
    named = docs.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)],
                        group(lang, source).alias("group"), group(lang).alias("parent"), F.col(text).alias("_text"))
    rows = add_text_counts(named, "_text", [c for c in named.columns if c != "_text"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed,
                             "x": F.array(*(c.cast("double") for c in statistics().values()))})
    judged = robust_distances(stage(spark, rows, "statistics"), list(STATISTICS.values()))
    cutoff = farthest(len(STATISTICS), lost)
    return judged.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)], "n_words", "word_chars",
                         "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))
