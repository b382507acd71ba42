"""Encoding and decoding with a SentencePiece BPE model, keeping offsets.

A text is normalised through the model's character map by longest prefix; each
normalised character remembers where its source began and ended, so that every
piece can be given the bytes of the original text that it stands for.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from eventide.llm.columns import add_columns, ragged
from eventide.llm.merges import PairMerges
from eventide.llm.words import WordTable

SPACE = "▁"  # stands for a space inside pieces
SPACE_RUN = re.compile(f"{SPACE}+[^{SPACE}]*|^[^{SPACE}]+")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class CharacterMap:
    """The compiled character map of a model: a double-array trie whose keys
    are UTF-8 prefixes and whose values point to their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, start: int) -> tuple[int, str] | None:
        """Length and replacement of the longest mapped prefix at ``start``."""
        node, best = self._below(0), None
        for i in range(start, len(text)):
            node ^= text[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[i]:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                best = i + 1 - start, self.units[node] & 0x7FFFFFFF
        if best is None:
            return None
        end = self.replacements.index(b"\0", best[1])
        return best[0], self.replacements[best[1]:end].decode()

    def _below(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source bytes [begin, end) of each of its
        characters, as an array of two columns."""
        if not self.units:
            sizes = utf8_sizes(text)
            ends = np.cumsum(sizes)
            return text, np.stack([ends - sizes, ends], axis=1)
        raw, at, out, spans = text.encode(), 0, [], []
        while at < len(raw):
            found = self.longest(raw, at)
            if found is None:
                size = 1 + sum(raw[at] >= x for x in (0xC0, 0xE0, 0xF0))
                found = size, raw[at:at + size].decode()
            out.append(found[1])
            spans += [(at, at + found[0])] * len(found[1])
            at += found[0]
        return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def utf8_sizes(text: str) -> np.ndarray:
    """Bytes of each character in UTF-8."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)


class PieceModel:
    """A SentencePiece BPE model with byte fallback, read from its file."""

    def __init__(self, path: str, limit: int = 300_000):
        from sentencepiece import sentencepiece_model_pb2
        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            spec.ParseFromString(file.read())
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if (not norm.escape_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (USER_DEFINED, UNUSED) for p in spec.pieces)):
            raise ValueError("the model uses white space or piece rules that are not supported")
        self.map = CharacterMap(norm.precompiled_charsmap)
        self.prefix, self.trim = norm.add_dummy_prefix, norm.remove_extra_whitespaces
        ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
            raise ValueError("a piece continues over a space")
        self.bytes = np.zeros(256, np.int64)
        for i, p in enumerate(spec.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
        #: Characters without a piece are numbered by code point behind the pieces.
        self.base = len(spec.pieces)
        symbol = lambda s: ids[s] if s in ids else self.base + ord(s) if len(s) == 1 else None
        pairs = []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                a, b = symbol(piece[:cut]), symbol(piece[cut:])
                if a is not None and b is not None:
                    pairs.append((a, b, spec.pieces[i].score, i))
        left, right, score, merged = map(np.array, zip(*pairs))
        rank = np.unique(-score, return_inverse=True)[1]
        self.merges = PairMerges(left, right, rank, merged, span=self.base + 0x110000)
        self.points = np.array(sorted(ord(p) for p in ids if len(p) == 1))
        self.point_ids = np.array([ids[chr(p)] for p in self.points])
        self.piece_chars = np.array([len(p.piece) for p in spec.pieces])
        self._prepare_decoding(spec.pieces)
        self.table = WordTable(self._encode_words, limit)

    def _prepare_decoding(self, pieces) -> None:
        raw = []
        for p in pieces:
            text = {CONTROL: "", UNKNOWN: " ⁇ "}.get(p.type, p.piece.replace(SPACE, " "))
            raw.append(bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else text.encode())
        self.raw_sizes = np.array([len(r) for r in raw])
        self.raw_starts = np.cumsum(self.raw_sizes) - self.raw_sizes
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def _encode_words(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of each word and how many characters each id covers."""
        joined = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.points, joined), len(self.points) - 1)
        symbols = np.where(self.points[at] == joined, self.point_ids[at], self.base + joined)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids, sizes = self.merges.apply(symbols, sizes)
        covers = self.piece_chars[np.minimum(ids, self.base - 1)]
        if len(lone := np.flatnonzero(ids >= self.base)):
            # characters without a piece become their bytes; the last covers the character
            raw = [self.bytes[list(chr(i - self.base).encode())] for i in ids[lone].tolist()]
            many = np.ones(len(ids), np.int64)
            many[lone] = [len(r) for r in raw]
            owner = np.repeat(np.repeat(np.arange(len(words)), sizes), many)
            sizes = np.bincount(owner, minlength=len(words))
            last = np.cumsum(many) - 1
            spread = np.zeros(len(owner), np.int64)
            spread[last] = covers
            covers, wide = spread, np.repeat(ids, many)
            wide[np.repeat(ids >= self.base, many)] = np.concatenate(raw)
            ids = wide
        return [ids.astype(np.int32), covers.astype(np.int32)], sizes

    def _normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text with escaped spaces, and source bytes by character."""
        out, spans = self.map.apply(text)
        if self.trim:
            keep = [m.span() for m in re.finditer(r"[^ ]+", out)]
            index = [i for n, (a, b) in enumerate(keep) for i in range(a - (n > 0), b)]
            out, spans = "".join(out[i] for i in index), spans[index]
        if self.prefix and out:
            out, spans = " " + out, np.concatenate([[[0, 0]], spans])
        return out.replace(" ", SPACE), spans

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text: ids, and begin and end of each in the text's bytes."""
        ready = [self._normalise(t) for t in texts]
        parts = [SPACE_RUN.findall(t) if SPACE * 2 in t else self._cut(t) for t, _ in ready]
        out = []
        for (_, spans), codes in zip(ready, self.table.look_up(parts)):
            if not len(codes):
                out.append((np.zeros(0, np.int64),) * 3)
                continue
            ids, covers = self.table.gather(codes)
            ends = np.cumsum(covers, dtype=np.int64)
            begins = spans[np.minimum(ends - covers, len(spans) - 1), 0]
            out.append((ids, begins, np.where(covers > 0, spans[np.maximum(ends, 1) - 1, 1], begins)))
        return out

    @staticmethod
    def _cut(text: str) -> list[str]:
        first, *rest = text.split(SPACE)
        return [first] * bool(first) + [SPACE + w for w in rest]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that form no character are replaced."""
        sizes = self.raw_sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ends):
            return ""
        at = np.repeat(self.raw_starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])
        text = self.raw[at].tobytes().decode("utf-8", "replace")
        if self.prefix and text.startswith(" ") and ids[0] not in (0, self.bytes[32]):
            return text[1:]
        return text


@functools.lru_cache(maxsize=1)
def model_of(path: str) -> PieceModel:
    """One per Python process, so that the next task finds its words known."""
    return PieceModel(path)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``df`` with the pieces of ``text`` and the text decoded from them.

    New columns: ``ids``; ``begins`` and ``ends``, the bytes of the original
    text that each id stands for (a byte of a character without a piece spans
    nothing but for the last, which spans the character); ``decoded``. A null
    text counts as empty and has no ids. ``model_file`` must exist on every
    executor. Existing columns of these names are replaced.
    """
    numbers = ArrayType(IntegerType(), False)

    def prepare():
        model = model_of(os.fspath(model_file))

        def compute(texts):
            found = model.encode([t or "" for t in texts])
            sizes = [len(ids) for ids, _, _ in found]
            flat = [np.concatenate([f[k] for f in found]).astype(np.int32) for k in range(3)]
            return [*(ragged(f, sizes, pa.int32()) for f in flat),
                    pa.array([model.decode(ids) for ids, _, _ in found], pa.string())]
        return compute

    fields = [StructField(n, numbers) for n in ("ids", "begins", "ends")]
    return add_columns(df, [text], [*fields, StructField("decoded", StringType())], prepare, keep)
