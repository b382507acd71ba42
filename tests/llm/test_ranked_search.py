"""Ranked search against the formula applied to every document."""

import math
import random
import re
from collections import Counter

from eventide.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def brute_force(docs, items, k):
    split = lambda text: re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(key, Counter(split(text))) for key, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        out |= {(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k])}
    return out


def test_ranks_equal_the_formula(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "HEAD", 16)
    rng = random.Random(3)
    words = ["Été", "x1", "the", "中文", "é"] + [f"w{i}" for i in range(80)]
    some = lambda n: " ,_".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, some(rng.choice([1, 3, 10, 40, 300]))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(None, "w1 w2"), (400, None), (401, ""), (402, " .-"), (403, "THE the")]
    items = [(i, some(rng.randint(1, 12))) for i in range(30)] + [(90, None), (91, "unknown words"), (92, docs[5][1])]
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, key int").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    expected = brute_force(docs, items, 10)
    for at_once in (2000, 12):
        monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
        rows = [tuple(r) for r in ranked_search.rank(frame, asked).collect()]
        assert set(rows) == expected and len(rows) == len(expected)
    assert ranked_search.rank(frame.where("false"), asked).count() == 0
    assert ranked_search.rank(frame, asked.where("false")).count() == 0
