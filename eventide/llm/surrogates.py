"""Personal data in texts replaced by made-up data of the same kind.

People, mail addresses, phone numbers, card and account numbers, IP addresses
and secrets are found by patterns. What replaces them depends on a key and on
the value alone, so that a value has the same surrogate wherever it stands, and
two values never share one. Names that a text has in full are also replaced where
they stand alone. Only Spark expressions are used.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    "latin women":
        "Abigail Adriana Agnes Alexandra Alice Alicia Amanda Amelia Amy Ana Angela Anita Anja Anna Anne "
        "Antonia Aisha Barbara Beatriz Birgit Brigitte Camille Carla Carmen Carol Caroline Catherine "
        "Cecilia Charlotte Chiara Christina Christine Clara Claire Claudia Cristina Deborah Diana Dorothy "
        "Elena Eleanor Elisabeth Elizabeth Ella Emily Emma Erika Esther Eva Fatima Fiona Francesca "
        "Gabriela Giulia Gloria Hannah Heather Heidi Helen Helena Ines Ingrid Irene Isabel Isabella Jane "
        "Janet Jennifer Jessica Joan Johanna Judith Julia Julie Karen Karin Katharina Katherine Kathleen "
        "Kelly Laura Lauren Lea Lena Linda Lisa Louise Lucia Lucy Magdalena Margaret Maria María Marie "
        "Marta Martha Mary Megan Melissa Mia Michelle Monica Monika Nancy Natalie Nicole Nina Nora Olivia "
        "Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rita Rosa Ruth Sabine Sandra Sara "
        "Sarah Sharon Silvia Simone Sofia Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Ursula "
        "Valentina Valeria Vanessa Veronica Victoria Virginia Yasmin Yvonne Zoe",
    "latin men":
        "Aaron Adam Adrian Ahmed Alan Albert Alberto Alejandro Alexander Ali Andreas Andrew Anthony "
        "Antoine Antonio Arthur Benjamin Bernard Brian Bruno Carl Carlos Charles Christian Christopher "
        "Daniel David Dennis Diego Dieter Dominik Donald Douglas Edward Eduardo Emil Enrique Eric Erik "
        "Fabian Felix Fernando Florian Francisco Frank François Frederick Friedrich Gary George Georg "
        "Giovanni Giuseppe Gregory Günter Hans Harold Harry Hassan Heinrich Henri Henry Hugo Ian Ibrahim "
        "Isaac Ivan Jack Jacob Jacques Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Joachim "
        "Johann Johannes John Jonas Jonathan Jorge Jose José Joseph Joshua Juan Jürgen Karl Keith Kenneth "
        "Kevin Klaus Lars Laurent Lawrence Leon Leonardo Louis Luca Lucas Ludwig Luis Lukas Manuel Marc "
        "Marco Marcus Mario Mark Markus Martin Matthew Matthias Max Michael Michel Miguel Mohamed "
        "Mohammed Muhammad Nathan Nicholas Nicolas Noah Oliver Olivier Omar Oscar Otto Pablo Patrick Paul "
        "Pedro Peter Philip Philippe Pierre Rafael Ralph Raymond Ricardo Richard Robert Roberto Roger "
        "Ronald Rudolf Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Thomas Timothy "
        "Tobias Tom Uwe Victor Vincent Walter Werner William Wolfgang Yusuf",
    "cyrillic women":
        "Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория "
        "Галина Дарья Евгения Екатерина Елена Елизавета Жанна Зинаида Инна Ирина Кристина Ксения Лариса "
        "Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталья Наталия Нина Оксана Ольга Полина "
        "Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна",
    "cyrillic men":
        "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий "
        "Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий "
        "Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел "
        "Пётр Роман Семён Сергей Станислав Степан Тимур Фёдор Юрий Ярослав",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Sr Sra"
#: Words within a surname that don't tell a person.
PARTICLES = "van von der den de la del della di da dos du le ten ter zu al el bin ibn"
#: Syllables of surrogate surnames, by script.
SYLLABLES = {"latin": "ba be bo da de do fa fi ga go ka ke ki la le li lo lu ma me mi mo na ne ni no pa po ra re "
                      "ri ro sa se si so ta te ti to va vi",
             "cyrillic": "ба бе во га да де ди жа за зи ка ки ко ла ле ли ло лу ма ме ми мо на не ни но па по ра ре "
                         "ри ро са се си со та те ти то ха"}
#: Syllables of a surname and of a mailbox.
SYLLABLE_COUNT = 10
#: Country codes of one and two digits; all others have three.
COUNTRY_CODES = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth"

def _any_of(names: str) -> str:
    """A pattern for any of ``names``, which tries only those with the right first letter."""
    by: dict[str, list[str]] = {}
    for name in names.split():
        by.setdefault(name[0], []).append(name[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by.items()) + r")(?!\p{L})"


_part = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)*"
_name = rf"{_part}(?:-{_part})*(?!\p{{L}})"
_given = _any_of(" ".join(GIVEN_NAMES.values()))
_title = _any_of(TITLES) + r"\.?"
#: Initials, particles and up to three names: second given names and surnames.
_rest = rf"(?: \p{{Lu}}\.| (?:{'|'.join(PARTICLES.split())})(?= )){{0,4}} {_name}"
#: What introduces a person, whatever the name.
_before = (r"(?<=\b(?:[Mm]y name is|[Nn]ame:|[Aa]uthor:|[Cc]ontact:|[Pp]atient:|[Aa]ttn:|(?:[Ww]ritten|[Ss]igned|[Pp]osted) by"
           r"|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo|[Mm]i chiamo|[Мм]еня зовут) )")
_after = r"(?= ?[<(][\w.%+-]{1,64}@)"
_unknown = rf"{_name}(?:{_rest}){{1,3}}"
_octet = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_gap = r"[ ./()\u00a0-]{0,2}"
_trunk = r"(?: ?\(0\))?"
#: Patterns by kind, in the order in which they are tried. Each may only begin
#: where its first character can, which keeps the search fast.
PATTERNS = {
    "secret": rf"(?<![A-Za-z])(?i:{SECRET_NAMES})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?[\w+/.~-]{{6,}}",
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    # international numbers have 8 to 15 digits; where a country has one length, digits after it are not taken
    "phone": rf"(?<![\w+])\+(?:[17](?:{_gap}\d){{10}}|3[34]{_trunk}(?:{_gap}\d){{9}}|44{_trunk}(?:{_gap}\d){{10}}|\d(?:{_gap}\d){{7,14}})(?!\d)"
             r"|(?<![\w+])\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "address": rf"(?<![\w.])(?:{_octet}\.){{3}}{_octet}(?!\w|\.\d)",
    # check digits run from 02 to 98
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}(?:0[2-9]|[1-8]\d|9[0-8])(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "number": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\w)",
    "hex": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|AKIA[0-9A-Z]{16})(?![A-Za-z0-9])",
    "person": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_title}(?: {_title})*|{_given}(?:-{_given})?)(?:{_rest}){{1,3}}"
              rf"|(?<!\p{{L}})(?=\p{{Lu}})(?:{_before}{_unknown}|{_unknown}{_after})",
}
#: Nothing starts inside a word, and most texts hold neither a digit, an @ nor a name.
ANY = r"(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"
HINTS = r"[0-9@]", PATTERNS["person"], PATTERNS["secret"]


def _hash(key: str, kind: str, *parts: Column) -> Column:
    """64 keyed bits as a number from 0; the key can't be told from it."""
    text = F.concat_ws("\0", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def _shuffle_number(key: str, kind: str, digits: Column) -> Column:
    """Another number of as many digits (2 to 36). Each half is shifted by a hash
    of the other, in turns, which can be undone: no two numbers become one."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    power = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    start = F.struct(F.substring(digits, F.lit(1), left).cast("bigint").alias("a"),
                     F.substring(digits, left + 1, right).cast("bigint").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, F.pmod(s["a"] + _hash(key, kind, i, s["b"], right) % power(left), power(left))
                   ).otherwise(s["a"])
        b = F.when(i % 2 == 1, F.pmod(s["b"] + _hash(key, kind, i, s["a"], left) % power(right), power(right))
                   ).otherwise(s["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    done = F.aggregate(F.sequence(F.lit(0), F.lit(5)), start, turn)
    return F.concat(F.lpad(done["a"].cast("string"), left, "0"), F.lpad(done["b"].cast("string"), right, "0"))


def _put_digits(template: Column, digits: Column, digit: str = r"\d") -> Column:
    """``template`` with what matches ``digit`` replaced, in order, by ``digits``."""
    between = F.split(template, digit, -1)
    one = F.concat(F.split(digits, ""), F.array(F.lit("")))
    return F.array_join(F.zip_with(between, one, lambda b, d: F.concat(b, F.coalesce(d, F.lit("")))), "")


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number (Luhn)."""
    def add(total: Column, d: Column) -> Column:
        twice = d["d"] * F.when(d["i"] % 2 == 0, 2).otherwise(1)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i")))
    return F.pmod(10 - F.aggregate(each, F.lit(0), add) % 10, F.lit(10))


def _no_card(value: Column) -> Column:
    """Whether a plain row of digits is no card number, but a time or a count."""
    return value.rlike(r"^\d{13,19}$") & (F.substring(value, -1, 1).cast("int") != _check_digit(
        F.substring(value, F.lit(1), F.length(value) - 1)))


def _number(key: str, value: Column) -> Column:
    """Keeps the first digit, and how the last one relates to the check digit:
    a valid card number stays valid."""
    digits = _only_digits(value)
    size = F.length(digits)
    made = F.concat(F.substring(digits, 1, 1),
                    _shuffle_number(key, "number", F.substring(digits, F.lit(2), size - 2)))
    off = F.substring(digits, -1, 1).cast("int") - _check_digit(F.substring(digits, F.lit(1), size - 1))
    new = _put_digits(value, F.concat(made, F.pmod(_check_digit(made) + off, F.lit(10)).cast("string")))
    return F.when(_no_card(value), value).otherwise(new)


def _phone(key: str, value: Column) -> Column:
    """Keeps the country code and the first digit after it. Only digits count, and
    not a "(0)" within: a number has one surrogate however it is written."""
    digits = F.regexp_replace(value, r"\(0\)|\D", "")
    head = F.when(value.startswith("+"), F.regexp_extract(digits, rf"^(?:{COUNTRY_CODES}|\d{{3}})\d", 0)).otherwise(
        F.substring(digits, 1, 1))
    rest = _shuffle_number(key, "phone", F.substring(digits, F.length(head) + 1, F.length(digits)))
    return _put_digits(value, F.concat(head, rest), r"(?!(?<=\()0\))\d")


def _address(key: str, value: Column) -> Column:
    """A permutation of all IPv4 addresses, built like ``_shuffle_number``."""
    octet = F.transform(F.split(value, r"\."), lambda x: x.cast("bigint"))
    start = F.struct((octet[0] * 256 + octet[1]).alias("a"), (octet[2] * 256 + octet[3]).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        return F.struct(s["b"].alias("a"), ((s["a"] + _hash(key, "address", i, s["b"])) % 65536).alias("b"))
    done = F.aggregate(F.sequence(F.lit(0), F.lit(3)), start, turn)
    octets = [f for h in "ab" for f in (F.floor(done[h] / 256), done[h] % 256)]
    return F.concat_ws(".", *(o.cast("bigint").cast("string") for o in octets))


def _syllables(key: str, kind: str, value: Column, script: str, count: int) -> Column:
    parts = F.array(*map(F.lit, SYLLABLES[script].split()))
    number, size = _hash(key, kind, value), len(SYLLABLES[script].split())
    digit = lambda i: F.call_function("div", number, F.lit(size**i)) % size  # plain division would round
    return F.concat(*(F.element_at(parts, (digit(i) + 1).cast("int")) for i in range(count)))


def _further(further: dict[str, int], part: Column, digits: list[str]) -> Column:
    """The number that ``further`` has for a part, written in ``digits``; mostly nothing."""
    if not further:
        return F.lit("")

    def write(number: int) -> str:
        return (write(number // len(digits)) if number >= len(digits) else "") + digits[number % len(digits)]
    known = F.create_map(*(F.lit(x) for name, number in further.items() for x in (name, write(number))))
    return F.coalesce(F.element_at(known, part), F.lit(""))


def _email(key: str, value: Column, further: dict[str, int]) -> Column:
    """A speakable mailbox at a reserved domain; mailboxes of one domain stay together."""
    value = F.lower(value)
    domain = _syllables(key, "domain", F.substring_index(value, "@", -1), "latin", 6)
    return F.concat(_syllables(key, "mailbox", value, "latin", SYLLABLE_COUNT),
                    _further(further, value, SYLLABLES["latin"].split()), F.lit("@"), domain, F.lit(".example"))


def _secret(key: str, value: Column, further: dict[str, int]) -> Column:
    """A hash as long as the secret, at least 16 characters, behind its name."""
    name = F.regexp_extract(value, rf"^(?i:{SECRET_NAMES})[\"']?\s*[:=]\s*[\"']?", 0)
    own = F.substring(value, F.length(name) + 1, F.length(value))
    made = F.sha2(F.concat_ws("\0", F.lit(key), F.lit("secret"), own), 256)
    return F.concat(name, F.substring(made, F.lit(1), F.greatest(F.length(own), F.lit(16))),
                    _further(further, value, [f"-{i}" for i in range(10)]))


def _account_check(country: Column, own: Column) -> Column:
    """Check digits of an account number, from 2 to 98: the rest of a division by 97."""
    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.rlike("[A-Z]"), rest * 100 + letter).otherwise(rest * 10 + c.try_cast("int")) % 97
    return 98 - F.aggregate(F.regexp_extract_all(F.concat(own, country, F.lit("00")), F.lit("[A-Z0-9]"), F.lit(0)),
                            F.lit(0), add)


def _account(key: str, value: Column) -> Column:
    """Keeps country and letters and makes other digits. A valid number stays valid."""
    country, own = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    digits = _only_digits(own)
    # numbers with under two digits have nothing to exchange
    made = F.when(F.length(digits) > 1, _put_digits(own, _shuffle_number(key, "account", digits))).otherwise(own)
    off = F.substring(value, 3, 2).cast("int") - _account_check(country, own)
    check = F.pmod(_account_check(country, made) + off - 2, F.lit(97)) + 2
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), made)


def _exchange(key: str, kind: str, items: Sequence[str]) -> dict[str, str]:
    """Another of ``items`` for each. Knowing some of them doesn't tell the others
    without the key."""
    order = sorted(items, key=lambda x: hmac.digest(key.encode(), f"{kind}\0{x}".encode(), hashlib.sha256))
    return dict(zip(order, [*order[1:], order[0]]))


def _given_name(key: str, word: Column) -> Column:
    """Another given name of the same script and gender; null for other words."""
    others: dict[str, str] = {}
    for kind, names in GIVEN_NAMES.items():
        others |= _exchange(key, kind, names.split())
    return F.element_at(F.create_map(*(F.lit(x) for pair in others.items() for x in pair)), word)


def _surname(key: str, word: Column, further: dict[str, int]) -> Column:
    made = {script: F.concat(_syllables(key, "surname", word, script, SYLLABLE_COUNT),
                             _further(further, word, SYLLABLES[script].split())) for script in SYLLABLES}
    return F.initcap(F.when(word.rlike(r"\p{IsCyrillic}"), made["cyrillic"]).otherwise(made["latin"]))


def _person(key: str, value: Column, further: dict[str, int]) -> Column:
    """Given names of the same script and gender, and made-up surnames in the same
    script. Titles and particles stay; initials become other letters."""
    letters = _exchange(key, "initial", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    words = F.split(value, " ")

    def other(word: Column, i: Column) -> Column:
        return (F.when(word.rlike(r"^\p{Lu}\.$"), F.translate(word, "".join(letters), "".join(letters.values())))
                .when((i < F.size(words) - 1) & word.rlike(rf"^(?:{_title}|{'|'.join(PARTICLES.split())})$"), word)
                .otherwise(F.coalesce(F.when(i < F.size(words) - 1, _given_name(key, word)),
                                       _surname(key, word, further))))
    return F.array_join(F.transform(words, other), " ")


def _is(kind: str, value: Column) -> Column:
    """Whether ``ANY`` has found ``value`` as one of ``kind``, without what stood around it."""
    around = f"|{_unknown}" if kind == "person" else ""
    return value.rlike(f"^(?:{PATTERNS[kind]}{around})$")


def surrogate(key: str, value: Column, further: dict[str, int] | None = None) -> Column:
    """What replaces one value that ``ANY`` has found. ``further``: see ``tell_apart``."""
    hashed = {"secret": _secret, "email": _email, "hex": _secret, "person": _person}
    others = {"phone": _phone, "address": _address, "account": _account, "number": _number}
    out = F.when(F.lit(False), F.lit(None))
    for kind in PATTERNS:
        out = out.when(_is(kind, value), hashed[kind](key, value, further or {}) if kind in hashed
                       else others[kind](key, value))
    return F.coalesce(out, F.lit("***"))


def _found(text: str) -> Column:
    """All values in a text; a null text has none."""
    hint = F.lit(False)
    for pattern in HINTS:
        hint = hint | F.col(text).rlike(pattern)
    return F.when(hint, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def shared_surrogates(docs: DataFrame, key: str, text: str = "text",
                      further: dict[str, int] | None = None) -> DataFrame:
    """Surrogates that more than one value would get, which should be none. A
    mail address counts as one value in upper and lower case."""
    values = docs.select(F.explode(_found(text)).alias("value")).distinct()
    plain = F.when(F.col("value").contains("@"), F.lower("value")).otherwise(F.col("value"))
    return (values.select(plain.alias("value"), surrogate(key, F.col("value"), further).alias("surrogate")).distinct()
            .groupBy("surrogate").agg(F.count("*").alias("n")).where("n > 1"))


def tell_apart(docs: DataFrame, key: str, text: str = "text") -> dict[str, int]:
    """Numbers from 1 for surnames, mail addresses and secrets in ``docs`` whose
    hash another one has too. Written behind the hash, which has a fixed length,
    they make every surrogate the only one. Other kinds can't collide.

    Hashes have over 50 bits: a few values among a billion are expected here.
    """
    value, word = F.col("value"), F.col("part")
    values = docs.select(F.explode(_found(text)).alias("value")).distinct()
    names = (values.where(_is("person", value)).select(F.explode(F.split("value", " ")).alias("part")).distinct()
             .select("part", _surname(key, word, {}).alias("made")))
    others = values.where(_is("email", value) | _is("secret", value) | _is("hex", value)).select(
        F.when(_is("email", value), F.lower("value")).otherwise(value).alias("part")).distinct().select(
        "part", F.when(_is("email", word), _email(key, word, {})).otherwise(_secret(key, word, {})).alias("made"))
    same = names.union(others).groupBy("made").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    rows = same.where(F.size("parts") > 1).select(F.posexplode("parts").alias("number", "part")).where("number > 0")
    return {r.part: r.number for r in rows.collect()}


def _names_alone(key: str, part: Column, names: Column, further: dict[str, int]) -> Column:
    """``part`` of a text with surrogates for single ``names``, and their number.
    ``names`` has the surnames and given names of people that the text names in full."""
    word = rf"(?<![\p{{L}}\d]){_name}"
    found = F.regexp_extract_all(part, F.lit(word), F.lit(0))
    known = lambda w: F.array_contains(names["last"], w) | F.array_contains(names["given"], w)
    new = F.transform(found, lambda w: F.when(F.array_contains(names["last"], w), _surname(key, w, further))
                      .when(F.array_contains(names["given"], w), _given_name(key, w)).otherwise(w))
    text = F.array_join(F.zip_with(F.split(part, word, -1), F.concat(new, F.array(F.lit(""))),
                                   lambda t, w: F.concat(t, w)), "")
    return F.struct(text.alias("text"), F.size(F.filter(found, known)).alias("n"))


def replace_private_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and ``n_replaced``, their number, which
    replaces a column of that name. No two values in ``docs`` share one.

    A person's surname or given name that stands alone in the same text gets the
    surrogate that it has in the full name. A null text stays null; text around the
    values and texts without any stay as they are. ``n_chars``, if there, follows
    the new text.
    """
    further = tell_apart(docs, key, text)
    values, names, parts = ("_" * (1 + max(map(len, docs.columns))) + c for c in ("values", "names", "parts"))
    people = F.transform(F.filter(values, lambda v: _is("person", v)), lambda v: F.split(v, " "))
    given = F.filter(F.flatten(people), lambda w: _given_name(key, w).isNotNull())
    out = docs.withColumn(values, _found(text)).withColumn(names, F.struct(
        F.transform(people, lambda p: F.element_at(p, -1)).alias("last"), given.alias("given")))
    plain = lambda t: F.struct(t.alias("text"), F.lit(0).alias("n"))
    between = F.split(text, ANY, -1)
    out = out.withColumn(parts, F.when(F.size(F.col(names)["last"]) > 0, F.transform(
        between, lambda t: _names_alone(key, t, F.col(names), further))).when(
        F.size(values) > 0, F.transform(between, plain)))  # most texts have no values and aren't split
    made = F.concat(F.transform(values, lambda v: surrogate(key, v, further)), F.array(F.lit("")))
    new = F.array_join(F.zip_with(parts, made, lambda t, v: F.concat(t["text"], v)), "")
    alone = F.aggregate(parts, F.lit(0), lambda n, t: n + t["n"])
    out = (out.withColumn(text, F.when(F.size(values) > 0, new).otherwise(F.col(text)))
           .withColumn("n_replaced", F.when(F.size(values) > 0, F.size(F.filter(values, lambda v: ~_no_card(v))) + alone)
                       .otherwise(0)).drop(values, names, parts))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out
