"""Outliers among documents: counts against brute force, small and large groups.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import outliers


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a\x0bb\x1cc", "é ü 𒀀 \u00a0 \u3000x", "# $a |\n# $a |\n\n \n", "same " * 40,
             " ".join(rng.choice("abcdefgh") for _ in range(300_000))]
    texts += ["".join(rng.choice("ab# \n\t") for _ in range(rng.randrange(200))) for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    got = outliers.judge_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_a_source_of_any_size_is_judged(spark):
    rng, rows = random.Random(5), []
    for source, size in (("one", 1), ("few", 8), ("some", 60), ("many", 600)):
        for i in range(size):
            words = [f"w{rng.randrange(10**5)}" for _ in range(rng.randrange(60, 120))]
            rows.append((len(rows), " ".join(words) + ".", source, False))
        rows.append((len(rows), " ".join(w + "$$$" for w in words), source, True))
    rows.append((len(rows), " ".join(w + "$$$" for w in words), "alone", True))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, junk boolean").withColumn(
        "lang", F.lit("en"))
    for r in outliers.judge_documents(docs, keep=["source", "junk"]).collect():
        assert r.kept != r.junk, r


@pytest.mark.parametrize("size, lost, expected", [(1, 0.05, 3.841), (2, 0.01, 9.210), (5, 0.001, 20.515),
                                                  (4, 0.05, 9.488)])
def test_farthest_equals_tables_of_the_distribution(size, lost, expected):
    assert abs(outliers.farthest(size, lost) - expected) < 1e-3
