"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct five-word shingles. A sketch throws every
shingle into one of its places, round by round, and keeps the smallest value per
place; after as many rounds as places each place is served in turn, so that
every one is filled in the end. Documents that agree on a band of the sketch are
candidates, which are confirmed on their whole sets.

Candidates are never paired with each other within a band. Each is compared
with the band's hub, the member that meets most others in its bands. Members that
this leaves apart can be linked only if they differ from what is common in their
group in the same shingles (see ``settle``), so only those are compared. Where many
differ in one shingle, they are a group of their own. The work therefore grows
with the size of a group, not with its square.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from eventide.llm.columns import add_columns, ragged
from eventide.llm.shingles import WordHasher, mix, windows
from eventide.session import stage

WORDS = 5
#: Places that a sketch has at most, and the share of linked pairs that may agree on no band.
MOST_PLACES, MISSED = 192, 1.5e-5
#: Members that others are compared with because of one shingle; more of them become a group of their own.
FEW = 64
#: Members whose sets show what is common in a group.
SAMPLE = 33
#: Odd factors that make one number of the places of a band, different for each place.
FACTORS = mix(np.arange(1, MOST_PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def layout(percent: int) -> tuple[int, int]:
    """Bands, and places in each, that show all but ``MISSED`` of the pairs which
    are just similar enough. Longer bands bring fewer candidates in vain."""
    for rows in range(6, 0, -1):
        alike = min((percent / 100) ** rows, 1 - 1e-9)
        bands = math.ceil(math.log(MISSED) / math.log1p(-alike))
        if bands * rows <= MOST_PLACES:
            return bands, rows
    raise ValueError(f"{percent} percent is too little for a sketch of {MOST_PLACES} places")


def shingle_set(hasher: WordHasher, text: str | None) -> np.ndarray:
    """Sorted distinct shingles. A text of fewer than five words is one shingle;
    one without words has none."""
    words = hasher.words((text or "").encode().lower())
    return np.unique(windows(words, min(WORDS, len(words))) if len(words) else words)


def node_of(shingles: np.ndarray) -> int | None:
    """One number for the whole set; none for an empty one."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None


def sketch(shingles: np.ndarray, places: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set. The share of equal places of
    two sketches estimates the similarity of their sets."""
    out = np.full(places, np.iinfo(np.uint64).max)
    step = max(1, min(places, 4096 // len(shingles)))  # small sets: several rounds at once
    for first in range(0, 2 * places, step):
        rounds = np.arange(first, min(first + step, 2 * places), dtype=np.uint64)[:, None]
        value = mix(shingles[None, :] + rounds * np.uint64(0x9E3779B97F4A7C15))
        place = np.where(rounds < places, value % np.uint64(places), rounds - np.uint64(places))
        # the round leads, so that a place keeps what an earlier round put there
        value = (rounds << np.uint64(54)) | (value >> np.uint64(10))
        np.minimum.at(out, place.astype(np.int64).ravel(), value.ravel())
        if out.max() < np.iinfo(np.uint64).max:
            break
    return out


def add_sketches(df: DataFrame, text: str, keep: list[str], percent: int) -> DataFrame:
    """``keep`` and ``node`` (a hash of the whole set; null if empty),
    ``n_shingles``, ``bands`` and ``bits`` (one bit per place)."""
    n_bands, n_rows = layout(percent)

    def prepare():
        hasher = WordHasher()

        def compute(texts):
            nodes, sizes, bands, bits = [], [], [], []
            for text in texts:
                own = shingle_set(hasher, text)
                sizes.append(len(own))
                if not len(own):
                    nodes.append(None)
                    continue
                nodes.append(node_of(own))
                made = sketch(own, n_bands * n_rows)
                bands.append((made * FACTORS[:len(made)]).reshape(n_bands, n_rows).sum(axis=1, dtype=np.uint64))
                bits.append(np.packbits((mix(made) & np.uint64(1)).astype(bool)).view(np.uint8))
            filled = np.array([n is not None for n in nodes])
            band = mix(np.concatenate(bands)).astype(np.int64) if bands else np.zeros(0, np.int64)
            bit = [np.frombuffer(b.tobytes().ljust(24, b"\0"), np.int64) for b in bits]
            return [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                    ragged(band, filled * n_bands, pa.int64()),
                    ragged(np.concatenate(bit) if bit else band, filled * 3, pa.int64())]
        return compute

    longs = ArrayType(LongType(), False)
    return add_columns(df, [text], [StructField("node", LongType()), StructField("n_shingles", LongType()),
                                    StructField("bands", longs), StructField("bits", longs)], prepare, keep)


def add_sets(df: DataFrame, text: str) -> DataFrame:
    """``node`` and ``shingles``, the whole set, of each ``text``."""
    def prepare():
        hasher = WordHasher()

        def compute(texts):
            sets = [shingle_set(hasher, t) for t in texts]
            return [pa.array([node_of(s) for s in sets], pa.int64()),
                    ragged(np.concatenate(sets).astype(np.int64), [len(s) for s in sets], pa.int64())]
        return compute

    fields = [StructField("node", LongType()), StructField("shingles", ArrayType(LongType(), False))]
    return add_columns(df, [text], fields, prepare, keep=[])


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``part``, the smallest node that it is connected to, for all
    ends of ``edges`` (``a``, ``b``).

    Every node takes the smallest label around it, then the label of its label,
    until nothing changes; star-shaped groups end after two steps.
    """
    spark = edges.sparkSession
    both = stage(spark, edges.select("a", "b").union(edges.select("b", "a")), "edges")
    labels = stage(spark, both.groupBy("a").agg(F.min("b").alias("part")).select(
        F.col("a").alias("node"), F.least("a", "part").alias("part")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "part"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("part").alias("near")))
        far = labels.select(F.col("node").alias("near"), F.col("part").alias("far"))
        step = stage(spark, labels.join(near, "node").join(far, "near").select(
            "node", F.least("part", "near", "far").alias("part"), F.col("part").alias("old")), "labels")
        labels = step.select("node", "part")
        if step.where("part <> old").isEmpty():
            return labels


def possible(percent: int) -> F.Column:
    """Whether sizes and sketches of ``a`` and ``b`` leave a link possible.

    Sketch bits agree for half of the places where values differ. The bound lies
    six standard deviations below what linked sets are expected to show.
    """
    places, share = math.prod(layout(percent)), (1 + percent / 100) / 2
    least = places * share - 6 * (places * share * (1 - share)) ** 0.5
    equal = places - sum(F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(3))
    return ((100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
            & (equal >= int(least)))


def whole_sets(texts: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """The shingle sets of all candidates, each from one document that has it."""
    wanted = members.select("node").distinct().join(nodes, "node").select(
        F.col("source._hash").alias("_hash"), F.col("source._key").alias("_source"))
    one = texts.join(wanted, (texts._hash == wanted._hash) & texts._key.eqNullSafe(wanted._source), "left_semi")
    return stage(texts.sparkSession, add_sets(one, "_text").dropDuplicates(["node"]), "shingle-sets")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` whose whole sets are similar enough."""
    side = lambda n: sets.select(F.col("node").alias(n), F.col("shingles").alias(f"{n}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b")


class Links:
    """The links found so far, and the parts of the table that they connect."""

    def __init__(self, nodes: DataFrame, sets: DataFrame, percent: int):
        looks = nodes.select("node", "size", "bits")
        self.sides = [looks.select(F.col("node").alias(n), F.col("size").alias(f"{n}_size"),
                                   F.col("bits").alias(f"{n}_bits")) for n in "ab"]
        self.sets, self.percent = sets, percent
        self.tested = self.edges = self.labels = None

    def test(self, pairs: DataFrame) -> None:
        """Compare ``pairs`` (``a``, ``b`` in any order) that haven't been yet."""
        spark = pairs.sparkSession
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = pairs.join(self.sides[0], "a").join(self.sides[1], "b").where(possible(self.percent)).select("a", "b")
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["a", "b"], "left_anti")
        pairs = stage(spark, pairs, "pairs")
        self.tested = pairs if self.tested is None else self.tested.union(pairs)
        found = stage(spark, confirm(pairs, self.sets, self.percent), "links")
        if self.edges is None or not found.isEmpty():
            self.edges = found if self.edges is None else self.edges.union(found)
            self.labels = connect(self.edges)

    def parts(self, members: DataFrame) -> DataFrame:
        """``members`` with the ``part`` of their ``node`` and the ``hub_part`` of their ``hub``."""
        hubs = self.labels.select(F.col("node").alias("hub"), F.col("part").alias("hub_part"))
        return (members.join(self.labels, "node", "left").join(hubs, "hub", "left")
                .withColumns({"part": F.coalesce("part", "node"), "hub_part": F.coalesce("hub_part", "hub")}))


def centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``group`` and ``centre``, the shingles that most of up to ``SAMPLE`` members
    of it have. Any set would do; one close to all members saves comparisons."""
    order = Window.partitionBy("group").orderBy(F.xxhash64("node", "group"), "node")
    some = members.select("group", "node", F.row_number().over(order).alias("at")).where(F.col("at") <= SAMPLE)
    size = some.groupBy("group").agg(F.count("*").alias("size"))
    return (some.join(sets, "node").select("group", F.explode("shingles").alias("shingle"))
            .groupBy("group", "shingle").agg(F.count("*").alias("n")).join(size, "group")
            .groupBy("group").agg(F.collect_list(F.when(2 * F.col("n") > F.col("size"), F.col("shingle"))).alias("centre")))


def settle(members: DataFrame, links: Links) -> None:
    """Find what connects the members of each ``group`` (``group``, ``node``).

    Let C be any set, D(x) the shingles that only one of x and C has, and
    k = (100 - percent) / (100 + percent). Sets are linked if they differ in at most
    k times their summed sizes: with f(x) = |D(x)| - k |x|, if D(a) and D(b) share at
    least (f(a) + f(b)) / 2 shingles. Where that is nothing, both are also linked with
    the member of smallest f, so all are compared with that one. Others share a
    shingle, and the first that they share, in any order, leaves enough of D(a) and
    D(b) behind it. Members are therefore compared if they have one among the ``first``
    of D(a), where f(a) <= f(b), and the ``most`` of D(b). The rarest come first.

    Where many have the same one, they become a group of their own. They all agree
    on that shingle, so its centre does too, and groups shrink until none is left.
    """
    spark, key, less, more = members.sparkSession, ["group", "shingle"], 100 - links.percent, 100 + links.percent
    while True:
        placed = members.join(links.labels, "node", "left").withColumn("part", F.coalesce("part", "node"))
        open_groups = placed.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        placed = stage(spark, placed.join(open_groups.where("low < high").select("group"), "group"), "members")
        if placed.isEmpty():
            return
        own, centre = F.col("shingles"), F.col("centre")
        differ = stage(spark, placed.join(links.sets, "node").join(centres(placed, links.sets), "group").select(
            "group", "node", (F.size(own) * less).alias("slack"),
            F.concat(F.array_except(own, centre), F.array_except(centre, own)).alias("differ"))
            .withColumn("far", F.size("differ") * more - F.col("slack")), "differences")  # f, times 100 + percent
        nearest = stage(spark, differ.groupBy("group").agg(
            F.min(F.struct("far", "node")).alias("nearest")).select("group", "nearest.*"), "nearest")
        links.test(differ.select("group", F.col("node").alias("a"))
                   .join(nearest.select("group", F.col("node").alias("b")), "group").where("a <> b"))

        parts = links.labels.select("node", "part")
        each = differ.select("group", "node", F.explode("differ").alias("shingle"))
        counts = each.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
        ranked = each.join(counts, key).groupBy("group", "node").agg(
            F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("order"))
        # shingles that nobody else has come before all others and are left out
        left = lambda far: F.size("differ") - F.greatest(F.lit(1), F.ceil(far / more)).cast("int") + 1
        alone = F.size("differ") - F.size("order")
        holders = (differ.join(ranked, ["group", "node"]).join(nearest.select("group", F.col("far").alias("least")), "group")
                   .join(parts, "node", "left")
                   .select("group", "node", F.coalesce("part", "node").alias("part"), "far", F.size("differ").alias("size"),
                           (left(F.col("far")) - alone).alias("first"), alone.alias("alone"),
                           F.posexplode(F.slice("order", F.lit(1), F.greatest(
                               F.lit(0), left((F.col("far") + F.col("least")) / 2) - alone))).alias("at", "shared"))
                   .select("group", "node", "part", "far", "size", (F.col("at") + F.col("alone")).alias("at"),
                           "shared.shingle", (F.col("at") < F.col("first")).alias("first")))
        holders = stage(spark, holders, "holders")
        sizes = holders.groupBy(key).agg(F.count_if("first").alias("n"), F.min("part").alias("low"),
                                         F.max("part").alias("high")).where("n > 0 and low < high")
        few = holders.join(sizes.where(F.col("n") <= FEW).select(key), key)
        side = lambda n: [F.col(c).alias(f"{n}_{c}") for c in ("part", "far", "size", "at")]
        a = few.where("first").select(*key, F.col("node").alias("a"), *side("a"))
        b = few.select(*key, F.col("node").alias("b"), *side("b"))
        need = F.greatest(F.lit(1), F.ceil((F.col("a_far") + F.col("b_far")) / (2 * more)))
        links.test(a.join(b, key).where(
            (F.struct("a_far", "a") < F.struct("b_far", "b")) & (F.col("a_part") != F.col("b_part"))
            & (F.col("a_size") - F.col("a_at") >= need) & (F.col("b_size") - F.col("b_at") >= need)).select("a", "b"))
        members = stage(spark, holders.join(sizes.where(F.col("n") > FEW).select(key), key).select(
            F.xxhash64(*key).alias("group"), "node"), "members")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85,
                    turns: int = 2) -> DataFrame:
    """Groups of near-duplicate documents.

    Documents are linked when their shingle sets share at least ``percent``
    hundredths of their union. Returns ``key``, ``text_hash``, ``group`` (equal
    within a group, null without words), ``n_shingles``, ``component_id`` (the smallest key
    among all that can be reached over links, the document's own if none) and
    ``kept`` (the key is that of its component). Words are compared with A-Z in
    lower case. ``turns`` is how often members of a band that its hub leaves apart
    are compared with one of them before differences are looked at; it changes
    the work, not the result. A null or blank text is linked with nothing. Repeated rows each
    come back. A null key names a component only if it has no other.
    """
    spark = df.sparkSession
    df = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    rows = stage(spark, add_sketches(df, "_text", ["_key", "_hash"], percent), "sketches")
    # equal sets are one node, however many documents have them
    nodes = stage(spark, rows.where("node is not null").groupBy("node").agg(
        F.min("_key").alias("first"), F.min(F.struct("_hash", "_key")).alias("source"),
        F.first("n_shingles").alias("size"), F.first("bits").alias("bits"),
        F.first("bands").alias("bands")), "distinct-sets")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    members = stage(spark, bands.join(shared, "band"), "bands")
    hubs = (members.join(members.groupBy("node").agg(F.sum("met").alias("weight")), "node")
            .groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub")))
    members = stage(spark, members.join(hubs.select("band", F.col("hub.node").alias("hub")), "band"), "bands")

    links = Links(nodes, whole_sets(df, nodes, members), percent)
    links.test(members.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = members.where("met > 2")  # a band of two is settled by its hub
    for turn in range(turns):
        now = links.parts(members).where("part <> hub_part")
        order = F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), "node", "part")
        centres = now.groupBy("band").agg(F.min(order).alias("centre"))
        links.test(now.join(centres, "band").where("part <> centre.part").select(
            F.col("node").alias("a"), F.col("centre.node").alias("b")))
    settle(members.select(F.col("hub").alias("group"), "node").distinct(), links)
    labels = links.labels
    names = (nodes.select("node", "first").join(labels, "node")
             .groupBy("part").agg(F.min("first").alias("component_id")))
    named = nodes.select("node", "first").join(labels, "node", "left").join(names, "part", "left").select(
        "node", F.coalesce("part", "node").alias("group"), F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(named, "node", "left").select(
        F.col("_key").alias(key), F.col("_hash").alias("text_hash"), "group", "n_shingles",
        F.when(F.col("node").isNull(), F.col("_key")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(F.col("node").isNull(), True).otherwise(
            F.col("_key").eqNullSafe(F.col("component_id"))).alias("kept"))


def keep_distinct(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the
    smallest key, and all rows without words."""
    found = stage(docs.sparkSession, near_duplicates(docs, key, text, **limits).where("group is not null").select(
        "group", F.struct(F.col(key).alias("key"), "text_hash").alias("row")), "groups")
    best = found.groupBy("group").agg(F.min("row").alias("best"))
    others = found.join(best, "group").where("row <> best").select("row").distinct()
    again = found.groupBy("row").count().where("count > 1").select("row")
    marked = docs.withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")))
    left = marked.join(others.withColumnRenamed("row", "_row"), "_row", "left_anti")
    again = again.withColumnRenamed("row", "_row")
    # only rows that repeat as a whole still need to be reduced to one
    return (left.join(again, "_row", "left_anti")
            .unionByName(left.join(again, "_row", "left_semi").dropDuplicates(["_row"])).select(*docs.columns))
