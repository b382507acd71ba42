"""Token counts of byte-level BPE without building the tokens.

Words are split into pre-tokens, their bytes laid out as ragged arrays, and the
merges of the vocabulary applied to all of them in step (see ``merges``); what
is left over is counted.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from eventide.llm.columns import add_columns
from eventide.llm.merges import PairMerges
from eventide.llm.words import WordTable, source_text, split_words

#: The pre-token pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies:
    itself where it is printable, else the next letter from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpeCounter:
    """Counts tokens as the tokenizer in a ``tokenizer.json`` file would.

    Added tokens, such as an end-of-text mark, count as one token wherever
    their string stands in a text.
    """

    def __init__(self, path: str, limit: int = 300_000):
        import regex
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        self.merges = PairMerges([vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs],
                                 range(len(pairs)), [vocab[a + b] for a, b in pairs],
                                 span=max(vocab.values()) + 1)
        self.pattern = regex.compile(PRE_TOKEN)
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.split_added = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self.table = WordTable(self._encode, limit)

    def _encode(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        tokens, owner = [], []
        for i, word in enumerate(words):
            found = self.pattern.findall(source_text(word))
            tokens += found
            owner += [i] * len(found)
        counts = np.bincount(owner, self._merged_sizes(tokens), len(words)).astype(np.int64)
        return [counts], np.ones(len(words), np.int64)

    def _merged_sizes(self, tokens: list[str]) -> np.ndarray:
        raw = [t.encode() for t in tokens]
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        return self.merges.apply(symbols, np.fromiter(map(len, raw), np.int64, len(raw)))[1]

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        extra = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            cut = [text]
            if any(a in text for a in self.added):
                cut = self.split_added.split(text)
                extra[i] = len(cut) - 1
            for piece in cut:
                parts.append(split_words(piece))
                owner.append(i)
        codes = self.table.look_up(parts)
        for i, c in zip(owner, codes):
            extra[i] += int(self.table.pools[0][c].sum())
        return extra


@functools.lru_cache(maxsize=1)
def counter_of(path: str) -> ByteBpeCounter:
    """One per Python process, so that the next task finds its words known."""
    return ByteBpeCounter(path)


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the column ``text``.

    ``tokenizer_file`` must exist on every executor. A null text counts as
    empty: no bytes and no tokens. Repeated rows each get their counts; columns
    named like a result are replaced by it. Memory is bounded by one slice of
    texts and the word table.
    """
    def prepare():
        counter = counter_of(os.fspath(tokenizer_file))

        def compute(texts):
            texts = [t or "" for t in texts]
            return [pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counter.count(texts), pa.int64())]
        return compute

    return add_columns(df, [text], [StructField("n_bytes", LongType()),
                                    StructField("n_tokens", LongType())], prepare, keep)
