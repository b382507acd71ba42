"""The text jobs against brute force, round trips and held-out accuracy.

All texts, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import near_dup, outliers, packing, page_text, pieces, surrogates, token_counts, vector_search

ODD_TEXTS = ["", " ", "a", "  two  spaces ", "\n\n a\n b\t", "aaaaaaaa aaaa", "x <|endoftext|>  y", "　全角 空白 𒀀",
             "▁ a▁b ▁▁", "<s> </s> <0x0A>", " " * 21 + "deep" + " " * 7, "👩‍👩‍👧 it's 'tis", "\x00 \x1c b", "word " * 3000]


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def words(seed, count, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    df = documents(spark, [*ODD_TEXTS, None]).withColumn("n_tokens", F.lit("clash"))
    got = {r.doc_id: r for r in token_counts.count_tokens(df, path).collect()}
    for i, text in enumerate([*ODD_TEXTS, ""]):
        assert got[i].n_tokens == len(library.encode(text, add_special_tokens=False).ids), repr(text)
        assert got[i].n_bytes == len(text.encode())


def test_pieces_equal_the_library_and_cover_the_text(spark):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in pieces.encode_pieces(documents(spark, [*ODD_TEXTS, None]), path).collect():
        text = row.text or ""
        assert row.ids == library.encode(text), repr(text)
        assert row.decoded == library.decode(row.ids)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(row.begins, row.ends)) == raw


def test_character_map_equals_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(library.serialized_model_proto())
    mapping = pieces.CharacterMap(spec.normalizer_spec.precompiled_charsmap)
    text, spans = mapping.apply("ﬁ㌔x")
    assert text == "fiキロx"
    assert spans.tolist() == [[0, 3], [0, 3], [3, 6], [3, 6], [6, 7]]


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    texts = [*ODD_TEXTS, None, *(" ".join(words(i, 5 + 37 * i % 1500)) for i in range(120))]
    library, ids = Tokenizer.from_file(path), {}
    for i, text in enumerate(texts):
        ids[i] = [*library.encode(text or "", add_special_tokens=False).ids, 0]
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    fill, seen = {}, {}
    for r in rows:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        seen.setdefault(r.doc_id, []).append((r.start, r.length))
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in [*seen.values(), *fill.values()]:
        places.sort()
        assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
    assert all(sum(n for _, n in own) == len(ids[i]) for i, own in seen.items()) and len(seen) == len(texts)
    total = sum(map(len, ids.values()))
    assert max(sum(n for _, n in f) for f in fill.values()) <= 1024
    assert len(fill) <= 1.05 * total / 1024 + 1
    assert packing.pack_documents(documents(spark, ["x"]).where("false"), path).count() == 0


@pytest.mark.parametrize("turns", [0, 2])
def test_near_duplicates_equal_brute_force(spark, turns):
    texts = [None, "", " \n", "one two", "ONE  two", "one two three four five"]
    for group in range(6):
        base = words(group, 150)
        for copy in range(12):
            own, rng = list(base), random.Random(100 * group + copy)
            for _ in range(copy % 5):
                own[rng.randrange(len(own))] = "edit"
            texts.append(" ".join(own))
    chain = words(50, 150)
    for step in range(10):  # each is linked with its neighbours only
        chain[15 * step] = f"edit{step}"
        texts.append(" ".join(chain))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
    rows = near_dup.near_duplicates(documents(spark, texts), turns=turns).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), first[i], first[i] == i) for i in range(len(texts))}
    repeated = documents(spark, texts).union(documents(spark, texts).where("doc_id in (5, 6)"))
    left = [r.doc_id for r in near_dup.keep_distinct(repeated).collect()]
    assert sorted(left) == [i for i in range(len(texts)) if first[i] == i]


def test_corpus_keeps_one_of_documents_that_share_four_fifths(spark):
    texts = []
    for group in range(20):
        base = words(1000 + group, 104, 10**9)
        texts += [" ".join(base), " ".join([*base[:-10], *words(2000 + group, 10, 10**9)])]  # 90 of 110 shingles
    assert near_dup.near_duplicates(documents(spark, texts)).where("kept").count() == 40
    left = corpus_pipeline.keep_distinct(spark, documents(spark, texts), "").collect()
    assert sorted(r.doc_id for r in left) == list(range(0, 40, 2))


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95, 100])
def test_bands_show_nearly_all_pairs_at_the_limit(percent):
    bands, places = near_dup.layout(percent)
    assert (1 - (percent / 100) ** places) ** bands < 2e-5


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    both = rng.integers(0, 2**63, 700, dtype=np.uint64)
    a, b = (near_dup.sketch(np.concatenate([both, rng.integers(0, 2**63, 150, dtype=np.uint64)]), 1024)
            for _ in range(2))
    assert abs((a == b).mean() - 0.7) < 0.05
    assert (near_dup.sketch(both[:1], 144) < np.iinfo(np.uint64).max).all()


def test_page_text_without_what_a_site_repeats(spark):
    def page(i, banner):
        return (f"<html><head><title>t</title></head><body><nav><li>Menu</nav>{banner}<h1>Head {i}</h1>"
                f"<p>Text &amp; <b>more</b>  {i}<br>end<p>Last<script>var x='</p>'</script>"
                f"<form>mail</form></body>")
    rows = [(i, "http://a.example/x", page(i, "<div>Buy now<div>today</div></div>")) for i in range(8)]
    rows += [(8, "http://b.example/", page(8, "<div>Own words</div>")), (9, None, None), (10, "x", ""),
             (11, "x", "<p>open <i>text"), (11, "x", "<p>open <i>text"),
             (12, "x", "<body>out<article>in<footer>f</footer><div class='comments'>c</div></article>")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts == {**{i: f"Head {i} Text & more {i} end Last" for i in range(8)},
                     8: "Own words Head 8 Text & more 8 end Last", 9: "", 10: "", 11: "open text", 12: "out in"}


def test_pages_are_not_shuffled_to_lose_a_small_template(spark):
    # made-up pages of one host
    rows = [(i, "http://a.example/x", f"<div>Buy now</div><p>Story {i}</p>") for i in range(8)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Story {i}" for i in range(8)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_page_text_outside_the_article_element_is_kept():
    pages = ["<div>Story</div><div class='comments'><article>Nice</article></div>",
             "<div>Story</div><aside><main><header>Teaser</header></main></aside>", "Story<article><footer>f</article>"]
    assert [[text for text, _ in page_text.read_page(p)] for p in pages] == [["Story"]] * 3


@pytest.mark.parametrize("page", [
    "<div class='content-area has-sidebar'>{}</div>", "<div class='layout right-sidebar'>{}</div>",
    "<section class='social-science'>{}</section>", "<div class='social'>{}</div><div class='right-sidebar'>More</div>",
    "<div class='article-header'><h1>Title</h1></div><p>Whole story</p>",
    "<div class='page-header'><h1>Title</h1></div><p>Whole story</p><div class='site-footer'>Imprint</div>",
    "<div id='topMenu'><a>Home</a><a>A long list of other pages</a></div>{}"
    "<div class='comment-list'>Nice story, and a comment longer than it</div>"])
def test_layouts_named_after_their_sides_keep_the_article(page):
    blocks = page_text.read_page(page.format("<h1>Title</h1><p>Whole story</p>"))
    assert " ".join(text for text, _ in blocks) == "Title Whole story"


def test_page_text_of_no_page_and_of_a_very_long_one(spark):
    story = " ".join(words(1, 200_000))
    rows = spark.createDataFrame([(1, "u", f"<nav>x</nav><p>{story}", "clash")],
                                 "page_id int, url string, html string, text string")
    assert page_text.main_text(rows).first().text == story
    assert page_text.main_text(rows.where("false")).count() == 0


def test_page_text_loses_only_what_different_pages_share(spark):
    notice = "<div>We <b>moved</b></div>"
    post = "<div class='post'>Long story<div>in parts</div></div>"
    rows = [(i, "http://a.example/", post) for i in range(6)]  # copies of one page
    rows += [(i, "http://b.example/", f"<main><p>Text {i}</p></main>{notice if i < 16 else ''}") for i in range(10, 110)]
    rows += [(i, "http://c.example/", f"<ul><li><a href='/'>Home</a><li>{i}</ul><div>Cake {i}<ul><li>1 egg</ul></div>")
             for i in range(200, 206)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        **{i: "Long story in parts" for i in range(6)}, **{i: f"Text {i}" for i in range(10, 110)},
        **{i: f"{i} Cake {i} 1 egg" for i in range(200, 206)}}


def test_surrogates_keep_kind_and_identity(spark):
    texts = ["Mail ann.71@mail.example.com or +1 (578) 555-6437 4111111111111111.", "ann.71@mail.example.com, 10.2.3.4!",
             "Anna Müller met Frau Müller", "Иван Петров", 'token = "40ba077d62935af6fd43"', "Clean text 12345, 3.14.15.",
             None, ""]
    df = documents(spark, texts).withColumn("n_chars", F.length("text"))
    rows = {r.doc_id: r for r in surrogates.replace_private_data(df, "key").collect()}
    assert [rows[i].n_replaced for i in range(8)] == [3, 2, 2, 1, 1, 0, 0, 0]
    assert [rows[i].text for i in (5, 6, 7)] == texts[5:]
    for i in range(5):
        for secret in ("ann.71", "555-6437", "4111111111111111", "10.2.3.4", "Müller", "Петров", "40ba077d"):
            assert secret not in rows[i].text
    mail = re.search(r"\S+@\S+", rows[0].text)[0]
    assert mail + "," in rows[1].text
    assert rows[0].n_chars == len(rows[0].text)
    card = re.search(r"\d{16}", rows[0].text)[0]
    double = [int(c) * (2 - i % 2) for i, c in enumerate(card)]
    assert sum(d - 9 if d > 9 else d for d in double) % 10 == 0
    person, again = re.match(r"(\w+ \w+) met Frau (\w+)", rows[2].text).groups()
    assert person.split()[1] == again and person.split()[0] in surrogates.GIVEN_NAMES["latin women"]
    assert rows[3].text.split()[0] in surrogates.GIVEN_NAMES["cyrillic men"]


def test_surrogates_are_distinct(spark):
    numbers = spark.range(3000).select("id", F.concat(F.lit("+1 (200) 555-"), F.lpad("id", 4, "0")).alias("text"))
    mails = spark.range(3000).select("id", F.concat(F.lit("u"), F.col("id"), F.lit("@x.example")).alias("text"))
    both = numbers.union(mails)
    assert surrogates.shared_surrogates(both, "k").isEmpty()
    assert surrogates.replace_private_data(both, "k").select("text").distinct().count() == 6000


def test_outliers_are_rejected_and_others_kept(spark):
    texts = [" ".join(words(i, 80 + i % 40, 100_000)) + "." for i in range(400)]
    junk = [" ".join(w + "$$$" for w in words(i, 90, 100_000)) for i in range(20)]
    docs = documents(spark, [*texts, *junk, None, "", "same five words come again " * 9]).withColumns(
        {"lang": F.when(F.col("doc_id") % 7 > 0, "en"), "source": F.lit("s")})
    rows = {r.doc_id: r for r in outliers.judge_documents(docs).collect()}
    assert len(rows) == 423
    assert all(rows[i].kept for i in range(400))
    assert not any(rows[i].kept for i in range(400, 423))
    assert rows[422].n_repeat_words == 45 and rows[422].base_failed and rows[420].n_words == 0
    assert outliers.judge_documents(docs.where("false")).count() == 0


def test_vector_search_finds_exact_neighbours(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[7] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.nearest(df, F.col("id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        cosine = unit @ unit[query]
        assert np.allclose([s for _, _, s in own], cosine[[v for _, v, _ in own]])
        cosine[query] = -2
        hits += len({v for _, v, _ in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 300 and max(r.query_id for r in got) < 5000
    assert next(r.vec_id for r in got if r.query_id == 50 and r.rank == 1) == 7
