"""Counts over whole texts that quality rules are made of."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from eventide.llm.columns import add_columns
from eventide.llm.shingles import WHITE, WordHasher, windows

WINDOW = 5
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct_words")


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    seen = windows(words, size)
    if len(seen) < 2:
        return 0
    _, which, times = np.unique(seen, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def count_text(hasher: WordHasher, text: str | None) -> tuple[int, ...]:
    text = text or ""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    words = hasher.words(raw)
    return (len(words), len(text) - int(WHITE[data].sum()), int(SYMBOL[data].sum()), repeated_lines(text),
            repeated_words(words), int(UPPER[data].sum()), len(np.unique(words)))


def add_text_counts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``COUNTS`` of the whole ``text``; a null text has
    no words. Columns of these names are replaced."""
    def prepare():
        hasher = WordHasher()

        def compute(texts):
            return [pa.array(c, pa.int64()) for c in zip(*(count_text(hasher, t) for t in texts))]
        return compute

    return add_columns(df, [text], [StructField(c, LongType()) for c in COUNTS], prepare, keep)
