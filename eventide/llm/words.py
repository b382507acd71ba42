"""Texts as sequences of words whose tokens are looked up, not recomputed.

Both kinds of tokenizer used here never join a token across a space that
precedes a visible character, so a text can be cut there, each distinct word
encoded once, and the tokens of a text gathered from the table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

CUT = re.compile(r" (?=\S)")
#: Characters that count as white space somewhere; after a space they keep it from opening a word.
WHITE = [chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
UNSAFE = [" " + c for c in WHITE]


def split_words(text: str) -> list[str]:
    """The text cut at each space before a visible character. The first part
    gets a space in front, which no other part begins with, so that it is told
    from a word that did follow a space."""
    if text.endswith(" ") or any(x in text for x in UNSAFE):
        parts = CUT.split(text)
    else:
        parts = text.split(" ")
    parts[0] = " " + parts[0]
    return parts


def source_text(part: str) -> str:
    """What a part from ``split_words`` stood for in the text."""
    return part[1:] if part.startswith(" ") else " " + part


class _Codes(dict):
    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class WordTable:
    """Distinct words and the values that belong to each.

    ``encode`` takes a list of words and returns one or more flat arrays and the
    number of values per word. The table starts anew when it holds more than
    ``limit`` words, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[list[np.ndarray], np.ndarray]],
                 limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.pools: list[np.ndarray] = []
        self.filled = 0
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.known = 0

    def look_up(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each list of words, the number of each word in the table."""
        if len(self.codes) > self.limit:
            self._clear()
        code = self.codes.__getitem__
        out = [np.fromiter(map(code, words), np.int64, len(words)) for words in texts]
        if new := self.codes.new:
            flats, sizes = self.encode(new)
            self._store(flats, np.asarray(sizes, np.int64))
            self.codes.new = []
        return out

    def _store(self, flats: list[np.ndarray], sizes: np.ndarray) -> None:
        total, known = int(sizes.sum()), self.known + len(sizes)
        if known > len(self.sizes):
            grow = max(known, 2 * len(self.sizes), 4096)
            self.sizes = np.concatenate([self.sizes, np.zeros(grow - len(self.sizes), np.int64)])
            self.starts = np.concatenate([self.starts, np.zeros(grow - len(self.starts), np.int64)])
        self.sizes[self.known:known] = sizes
        self.starts[self.known:known] = self.filled + np.cumsum(sizes) - sizes
        if not self.pools:
            self.pools = [np.zeros(max(total, 4096), f.dtype) for f in flats]
        if self.filled + total > len(self.pools[0]):
            grow = max(self.filled + total, 2 * len(self.pools[0]))
            self.pools = [np.concatenate([p, np.zeros(grow - len(p), p.dtype)]) for p in self.pools]
        for pool, flat in zip(self.pools, flats):
            pool[self.filled:self.filled + total] = flat
        self.filled += total
        self.known = known

    def gather(self, codes: np.ndarray) -> list[np.ndarray]:
        """The values of all given words in order, one array per pool."""
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return [p[:0] for p in self.pools]
        at = np.repeat(self.starts[codes] - ends + sizes, sizes) + np.arange(ends[-1])
        return [p[at] for p in self.pools]
