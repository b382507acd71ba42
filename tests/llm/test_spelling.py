"""Spelling variants against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter

from eventide.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute_force(rows, every):
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            check = zlib.crc32(f"{key}:{run}".encode())
            if check % every == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    stems = ["letters", "lettera", "committee", "Àéîõüÿ", "aaaaaaa", "aaaaaaaa", "letter", "bletters", "x" * 30]
    stems += ["".join(rng.choice("ab") for _ in range(rng.randint(6, 8))) for _ in range(25)]
    rows = [(1, None), (2, ""), (2, " ,;× 12"), (None, "short")]
    for i in range(60):
        some = [rng.choice(stems[:1 + rng.randrange(len(stems))]) for _ in range(60)]
        rows.append((i, "-".join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in some)))
    rows += [(100 + i, " ".join(["receive"] * 60 + ["receivee"] * 6 + ["receeivee", "recieve"])) for i in range(10)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, word int")
    found = spelling.group_variants(spelling.count_words(spelling.drop_letters(spelling.letter_runs(docs), 7))).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 7) and len(found) == len({r.word for r in found})
    assert any(r.form and r.form != r.root for r in found)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(spelling.letter_runs(docs).select("run").toDF("word"))).count() == 0
