"""Which personal data is found, and that no two values share a surrogate.

All names and numbers below are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventide.llm import surrogates


def test_whole_names_and_international_numbers_are_replaced(spark):
    found = ["Dr. John Smith", "Mary Jane Watson", "Prof. Dr. Xenia Quill", "Heather O'Neil", "John F. McDonald",
             "Ludwig van Hoorn", "Juan García López", "Пётр Иванов", "+14155552671", "+33 6 12 34 56 78",
             "+49 151 12345678", "+1 (578) 555-6437", "(030) 555 6437", "+44 (0)20 7946 0958"]
    # German numbers have no fixed length: digits right after one belong to it
    tails = [" met" if "+49" in v else " 99.5 met" for v in found]
    rows = spark.createDataFrame([(i, f"so {v}{t}") for i, (v, t) in enumerate(zip(found, tails))],
                                 "doc_id int, text string")
    # with this key, no given name becomes another one of the same person
    got = {r.doc_id: r for r in surrogates.replace_private_data(rows, "first key").collect()}
    for i, value in enumerate(found):
        assert got[i].n_replaced == 1 and got[i].text.startswith("so ") and got[i].text.endswith(tails[i]), got[i]
        for word in value.replace("-", " ").split():
            if len(word) > 3 and word not in ("Prof.", "(578)", "(030)", "(0)20"):
                assert word not in got[i].text, got[i]


def test_values_with_equal_hashes_get_different_surrogates(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLE_COUNT", 1)  # 42 hashes for 60 surnames
    names = ["Anna B" + a + b for a in "aeiouy" for b in "bcdfghklmn"]
    rows = spark.createDataFrame([(n,) for n in names], "text string")
    assert len({r.text for r in surrogates.replace_private_data(rows, "key").collect()}) == 60


def replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumns(
        {"_values": F.lit("kept"), "n_replaced": F.lit("replaced")})
    got = sorted(surrogates.replace_private_data(rows, "key").collect())
    assert all(r._values == "kept" for r in got) and len(got) == len(texts)
    return [(r.text, r.n_replaced) for r in got]


def test_names_alone_and_unknown_names(spark):
    (first, n), (second, _), (third, _), (long, many), (clean, none) = replaced(spark, [
        "Anna Müller arrived. Later Müller left, and Anna's dog.", "my name is Wei Zhang. Yours, Zhang",
        "Priyanka Chopra <pc@mail.example.com> wrote", "Anna Müller. " + "Then Müller spoke. " * 5000,
        "Then Müller spoke in New York, at 1767225600000."])
    given, last = first.split()[:2]
    assert first == f"{given} {last} arrived. Later {last} left, and {given}'s dog." and n == 3
    assert "Anna" not in first and "Müller" not in first
    assert "Zhang" not in second and second.split()[4][:-1] == second.split()[-1]
    assert "Chopra" not in third and "Priyanka" not in third
    assert many == 5001 and "Müller" not in long and long.count(last) == 5001
    assert (clean, none) == ("Then Müller spoke in New York, at 1767225600000.", 0)


def test_a_phone_number_has_one_surrogate_in_all_spellings(spark):
    texts = ["+1 (578) 555-6437", "+15785556437", "+1 578 555 6437", "+44 (0)20 7946 0958", "+44 20 7946 0958"]
    digits = [re.sub(r"\(0\)|\D", "", t) for t, _ in replaced(spark, texts)]
    assert len(set(digits[:3])) == len(set(digits[3:])) == 1 and digits[0][:2] == "15" and digits[3][:3] == "442"
    assert digits[0] != "15785556437"


def test_valid_accounts_stay_valid(spark):
    def rest(account):
        own = account.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606"]
    for account, (new, n) in zip(accounts, replaced(spark, accounts)):
        assert n == 1 and new != account and rest(account) == rest(new) == 1 and new[:2] == account[:2]


def test_no_texts(spark):
    assert surrogates.replace_private_data(spark.createDataFrame([], "text string"), "key").count() == 0
