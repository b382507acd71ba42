"""Toxic documents by how well their words compress.

Two zstandard dictionaries are trained, one on what sets toxic documents apart
and one on ordinary text. Each word of a text, as a window between two fixed
strings, is compressed with both. A word that the toxic dictionary knows gets
shorter there. How toxic a document is for a given saving is calibrated on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from eventide.llm.columns import add_columns
from eventide.llm.labelled import labelled_sample

#: Both dictionaries end with these strings, so that every window has a match
#: and only the word between them makes a difference.
BEFORE, AFTER = b"0123456789ABCDEFGHIJKLMNOPQRSTUV", b"}{~ZYXWVUTSRQPONMLKJIHGFEDCBA9876"
GRAM = 5
MOST_SAVED = 15


def distinct_words(text: str | None) -> list[str]:
    return sorted(set((text or "").lower().split()))


def grams(word: bytes) -> list[bytes]:
    return [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]


class CompressionDistance:
    """Both dictionaries and the calibration."""

    def __init__(self, toxic: list[list[str]], ordinary: list[list[str]], level: int = 12,
                 size: int = 8192, words_kept: int = 500_000):
        self.level, self.words_kept = level, words_kept
        mark = self._telling(toxic[::2], ordinary[::2])
        self.toxic = self._fragments(toxic[::2], mark, size)
        self.ordinary = self._ordinary(ordinary[::2], mark, size)
        self._open()
        self.chance = self._calibrate(toxic[1::2], ordinary[1::2])

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("compressors", "saved")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def _open(self) -> None:
        import zstandard
        self.saved: dict[str, int] = {}
        self.compressors = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content + BEFORE + AFTER,
                                                  dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=self.level)
            self.compressors.append(zstandard.ZstdCompressor(
                level=self.level, dict_data=words, write_content_size=False, write_dict_id=False))

    @staticmethod
    def _telling(toxic: list[list[str]], ordinary: list[list[str]]) -> set[bytes]:
        """Byte sequences found in far more toxic than ordinary documents."""
        def spread(docs):
            seen = Counter()
            for words in docs:
                seen.update({g for w in words for g in grams((" " + w).encode())})
            return seen
        bad, good = spread(toxic), spread(ordinary)
        a, b = max(len(toxic), 1), max(len(ordinary), 1)

        def tells(gram: bytes) -> bool:
            x, y = bad[gram], good[gram]
            share = (x + y) / (a + b)
            sigma = (share * (1 - share) * a * b / (a + b)) ** 0.5
            return x >= 4 and x / a > 6 * y / b and x - share * a > 4 * sigma
        return {g for g in bad if tells(g)}

    @staticmethod
    def _fragments(docs: list[list[str]], telling: set[bytes], size: int) -> bytes:
        """Content of the toxic dictionary: the parts of words made of telling
        sequences, the most common ones last, where they are cheapest to name."""
        found = Counter()
        for words in docs:
            for word in words:
                raw = (" " + word).encode()
                start = None
                for i, gram in enumerate([*grams(raw), b""]):
                    if gram in telling:
                        start = i if start is None else start
                    elif start is not None:
                        found[raw[start:i + GRAM - 1]] += 1
                        start = None
        common = sorted(found, key=lambda f: (found[f], f))
        return b"".join(f for f in common if found[f] >= 3)[-size:]

    @staticmethod
    def _ordinary(docs: list[list[str]], telling: set[bytes], size: int) -> bytes:
        """Content of the ordinary dictionary, chosen by zstandard's trainer."""
        import zstandard
        words = [raw for own in docs for w in own
                 if telling.isdisjoint(grams(raw := (" " + w).encode()))]
        samples = [b"".join(words[i:i + 8]) for i in range(0, min(len(words), 400_000), 8)]
        try:
            made = zstandard.train_dictionary(size, samples, k=32, d=6, steps=1, threads=1)
            return made.as_bytes()[-size + 600:]
        except zstandard.ZstdError:  # too little text to train on
            return b"".join(samples)[-size:]

    def saving(self, text: str | None) -> int:
        """Most bytes that one word saves with the toxic dictionary."""
        if len(self.saved) > self.words_kept:
            self.saved = {}
        most, saved = 0, self.saved
        for word in set((text or "").lower().split()):
            gain = saved.get(word)
            if gain is None:
                window = BEFORE + (" " + word).encode() + b" " + AFTER
                plain, toxic = (len(c.compress(window)) for c in self.compressors)
                gain = saved[word] = plain - toxic
            if gain > most:
                most = gain
        return min(most, MOST_SAVED)

    def _calibrate(self, toxic: list[list[str]], ordinary: list[list[str]]) -> np.ndarray:
        """Chance of being toxic for each saving: it never falls with the saving,
        and both classes count alike."""
        bad, good = (np.bincount([self.saving(" ".join(d)) for d in docs], minlength=MOST_SAVED + 1)
                     / max(len(docs), 1) for docs in (toxic, ordinary))
        blocks = []  # pool neighbours until the chances rise
        for x, y in zip(bad + 1e-4, good + 1e-4):
            blocks.append([x, y, 1])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
        return np.concatenate([np.full(n, x / (x + y)) for x, y, n in blocks])

    def score(self, text: str | None) -> float:
        return float(self.chance[self.saving(text)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 4000,
                 key: str = "doc_id", text: str = "text") -> CompressionDistance:
    """Dictionaries from at most ``rows_per_class`` labelled documents of each
    class, of which every second one serves for the calibration."""
    def compute(texts):
        return [pa.array([distinct_words(t) for t in texts], pa.list_(pa.string()))]

    sample = labelled_sample(docs, labels, label, rows_per_class, key, text)
    rows = add_columns(sample, ["text"], [StructField("words", ArrayType(StringType()))],
                       lambda: compute, keep=["label"]).collect()
    words = [sorted(r.words for r in rows if r.label == value) for value in (1, 0)]
    order = np.random.default_rng(0)
    return CompressionDistance(*([own[i] for i in order.permutation(len(own))] for own in words))


def score_toxicity(docs: DataFrame, model: CompressionDistance, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (toxic). A null or blank text gets
    the score of a text without toxic words. A column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value
        return lambda texts: [pa.array([model.score(t) for t in texts], pa.float64())]

    return add_columns(docs, [text], [StructField("score", DoubleType())], prepare, keep)
