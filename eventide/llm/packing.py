"""Packing token sequences of all documents into training sequences.

Documents are cut into full sequences and one tail each. How many tails of
which lengths share a sequence is a cutting-stock problem over the histogram of
lengths: a linear program over patterns, where a knapsack by dynamic
programming finds the pattern that would save most at the current prices. The
rounded patterns are dealt to the pieces by their rank within their length.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.token_counts import PRE_TOKEN, byte_letters
from eventide.llm.words import WordTable, source_text, split_words
from eventide.session import stage

PIECE_FIELDS = "start long, length long, ids_crc32 long, doc_tokens long"


class TokenIds:
    """Token ids of texts, as the byte-level BPE tokenizer in a
    ``tokenizer.json`` file gives them. Each distinct word is encoded once."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # where ids follow the order of merges, they serve as ranks of a faster encoder
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in self.tokenizer.get_vocab().items()
                 if token not in self.added}
        self.words = tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.table = WordTable(self._encode)

    def _encode(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        ids = [self.words.encode_ordinary(source_text(w)) for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for own in ids for i in own), np.uint32, int(sizes.sum()))
        return [flat], sizes

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        # an added token takes part in the split of the text around it
        whole = [any(a in t for a in self.added) for t in texts]
        codes = self.table.look_up([[] if w else split_words(t) for t, w in zip(texts, whole)])
        for text, as_one, own in zip(texts, whole, codes):
            if as_one:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            elif len(own):
                yield self.table.gather(own)[0]
            else:
                yield np.zeros(0, np.uint32)


@functools.lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One per Python process, so that the next task finds its words known."""
    return TokenIds(path)


def cut_documents(df: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``. Each document's ids, followed by ``end_id``, are cut into
    pieces of ``capacity`` and a shorter tail. A null text counts as empty: one
    piece with the end id alone."""
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(os.fspath(tokenizer_file))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, out = [], []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for row, ids in enumerate(ids_of.encode(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        rows.append(row)
                        out.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in zip(*out))],
                    names=[key, "start", "length", "ids_crc32", "doc_tokens"])

    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, {PIECE_FIELDS}")


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """Copies of each size that fit into ``room`` and earn most, and what they
    earn: a knapsack table over every exact fill, taking the best last piece."""
    worth, last = np.full(room + 1, -np.inf), np.zeros(room + 1, np.int64)
    worth[0] = 0.0
    for fill in range(int(sizes[0]), room + 1):
        gain = prices[:np.searchsorted(sizes, fill, side="right")]
        gain = gain + worth[fill - sizes[:len(gain)]]
        last[fill] = best = int(gain.argmax())
        worth[fill] = gain[best]
    fill = int(worth.argmax())
    copies, top = np.zeros(len(sizes), np.int64), float(worth[fill])
    while fill:
        copies[last[fill]] += 1
        fill -= int(sizes[last[fill]])
    return copies, top


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, gap: float = 0.002,
                   most_steps: int = 4000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, for the fewest sequences.

    Column generation by the simplex method. ``gap`` is how close to the optimum
    it must come. No packing needs fewer sequences than the total size fills, nor
    fewer than the present number divided by what the best pattern earns.
    ``most_steps`` bounds the patterns tried; wherever it stops, the patterns
    hold all pieces.
    """
    full = float(sizes @ counts) / room
    fits = room // sizes
    patterns, inverse, use = np.diag(fits), np.diag(1.0 / fits), counts / fits
    for _ in range(most_steps):
        copies, earned = best_pattern(sizes, inverse.sum(axis=0), room)
        if use.sum() <= (1 + gap) * max(full, use.sum() / earned):
            break
        column = inverse @ copies
        ratio = np.where(column > 1e-9, use / np.maximum(column, 1e-9), np.inf)
        out = int(np.argmin(ratio))
        use = np.maximum(use - ratio[out] * column, 0)
        use[out] = ratio[out]
        pivot = inverse[out] / column[out]
        inverse -= np.outer(column, pivot)
        inverse[out] = pivot
        patterns[:, out] = copies
    return [(patterns[:, i], float(use[i])) for i in range(len(sizes)) if use[i] > 0]


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                   classes: int = 128) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, number of
    pieces, first sequence, offset), where pieces of consecutive ranks go to
    consecutive sequences. The number of rows is bounded by ``capacity``, not by
    the number of pieces.

    The linear program sees lengths rounded up to one of ``classes`` sizes; its
    patterns are then filled with exact lengths, and the room that rounding left
    in them with whatever still fits.
    """
    left = {int(n): int(c) for n, c in zip(lengths, counts)}
    rank = dict.fromkeys(left, 0)
    rows, sequence = [], 0

    def place(pieces: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in pieces:
            rows.append((n, rank[n], times, sequence, offset))
            rank[n] += times
            left[n] -= times
            offset += n
        sequence += times

    def top_up(pieces: list[int]) -> list[int]:
        """``pieces`` and the longest others that fit beside them."""
        room, pieces = capacity - sum(pieces), list(pieces)
        for n in range(min(room, capacity), 0, -1):
            if n <= room and left.get(n):
                take = min(left[n] - pieces.count(n), room // n)
                pieces += [n] * take
                room -= take * n
        return pieces

    if left.get(capacity):
        place([capacity], left[capacity])
    unit = -(-capacity // classes)
    members: dict[int, list[int]] = {}
    for n in sorted(left):
        if left[n]:
            members.setdefault(-(-n // unit), []).append(n)
    if members:
        sizes = np.array(sorted(members))
        totals = np.array([sum(left[n] for n in members[s]) for s in sizes.tolist()], float)
        for copies, use in solve_patterns(sizes, totals, capacity // unit):
            times = int(use + 1e-6)
            while times > 0:
                pieces = []
                for size, wanted in zip(sizes.tolist(), copies.tolist()):
                    for n in reversed(members[size]) if wanted else ():
                        take = min(wanted, left[n])
                        pieces += [n] * take
                        wanted -= take
                    if wanted:
                        break
                else:
                    pieces = top_up(pieces)
                    part = min(times, *(left[n] // pieces.count(n) for n in set(pieces)))
                    place(pieces, part)
                    times -= part
                    continue
                break
    # what rounding left over: the longest piece first, then whatever still fits
    while any(left.values()):
        pieces = top_up([])
        place(pieces, min(left[n] // pieces.count(n) for n in set(pieces)))
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (with ``length`` and ``ids_crc32``) with ``sequence_id`` and
    ``offset``. Every piece gets one place; sequences are filled without gaps.

    Only the histogram of lengths (at most ``capacity`` rows) reaches the driver.
    Equal lengths are ranked in as many parts as there are shuffle partitions, so
    a very common length doesn't meet in one task. No pieces: an empty result.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stage(spark, pieces, "pieces").withColumn(
        "_part", F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "length"]), F.lit(parts)))
    sizes = stage(spark, pieces.groupBy("length", "_part").count(), "piece-counts")
    histogram = sizes.groupBy("length").agg(F.sum("count")).orderBy("length").collect()
    lengths, counts = (np.array([r[i] for r in histogram], np.int64) for i in (0, 1))
    plan = plan_sequences(lengths, counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "_part").orderBy(
        *[c for c in pieces.columns if c not in ("length", "_part")])
    ranked = (pieces.withColumn("_rank", F.row_number().over(within) - 1)
              .join(starts, ["length", "_part"])
              .select(*[c for c in pieces.columns if c != "_part"],
                      (F.col("_first") + F.col("_rank")).alias("_rank")))
    names = [c for c in ranked.columns if c != "_rank"]
    #: ranks of all lengths on one line, so that one search finds the place
    base = np.concatenate([[0], np.cumsum(counts)])
    line = base[np.searchsorted(lengths, plan[:, 0])] + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy()
            at = base[np.searchsorted(lengths, length)] + batch.column(len(names)).to_numpy()
            row = np.searchsorted(line, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan[row, 3] + at - line[row]), pa.array(plan[row, 4])],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(df: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents as pieces of training sequences: the columns of
    ``cut_documents`` with ``sequence_id`` and ``offset``. Sequences are meant to
    be padded to ``capacity``, unless their length is a power of two."""
    return pack(cut_documents(df, tokenizer_file, capacity, end_id, key, text), capacity)
