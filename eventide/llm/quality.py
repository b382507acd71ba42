"""Quality of documents by a vote of their nearest labelled neighbours.

A text is described by what its characters look like (word shapes, marks, case)
and by how much it repeats itself. Latent directions of these terms are found on
labelled documents, whose vectors go to every task. Each document is compared
with all of them, in blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from eventide.llm.columns import add_columns, ragged
from eventide.llm.labelled import labelled_sample
from eventide.llm.shingles import WordHasher, windows

SHAPES = 32
REPEAT_STEPS = 10
TERMS = SHAPES**3 + 3 * (REPEAT_STEPS + 1)


def shape_table() -> np.ndarray:
    """The shape of each byte: letters by case, digits, spaces, line ends, and
    marks of their own as far as there are numbers left."""
    shape = np.full(256, 1)
    shape[:33] = 4
    shape[10], shape[65:91], shape[48:58] = 5, 2, 3
    shape[[ord(c) for c in ".,!?;:'\"()-|$%&*#<>=/@_{}"]] = np.arange(6, 31)
    shape[[ord(c) for c in "[]\\^`~+"]] = 31
    return shape


def describe(hasher: WordHasher, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a text and their weights: triples of shapes, where a run of one
    shape counts as two at most, and steps of how much is repeated."""
    raw = (text or "").encode()
    words = hasher.words(raw)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    shape = SHAPE[np.frombuffer(raw, np.uint8)]
    same = np.concatenate([[False, False], (shape[2:] == shape[1:-1]) & (shape[2:] == shape[:-2])])
    shape = np.concatenate([[5], shape[~same[:len(shape)]], [5]])
    codes, counts = np.unique((shape[:-2] * SHAPES + shape[1:-1]) * SHAPES + shape[2:], return_counts=True)
    weights = np.log1p(1000 * counts / counts.sum())
    extra = []
    for i, size in enumerate((1, 2, 5)):
        seen = windows(words, size)
        share = 1 - len(np.unique(seen)) / len(seen) if len(seen) else 0.0
        extra.append(SHAPES**3 + i * (REPEAT_STEPS + 1) + round(share * REPEAT_STEPS))
    return (np.concatenate([codes, extra]).astype(np.int32),
            np.concatenate([weights, np.full(3, 3.0)]).astype(np.float32))


SHAPE = shape_table()


class NeighbourVote:
    """Labelled latent vectors and the way from terms to them."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                 directions: int = 48, neighbours: int = 25, sharpness: float = 8.0):
        self.neighbours, self.sharpness = neighbours, sharpness
        self.labels = np.asarray(labels, np.float32)
        self.prior = float(self.labels.mean()) if len(labels) else 0.5
        seen = np.bincount(np.concatenate([c for c, _ in rows]) if rows else [], minlength=TERMS)
        kept = np.flatnonzero(seen >= 3)
        self.column = np.full(TERMS, -1)
        self.column[kept] = np.arange(len(kept))
        self.rarity = np.log1p(len(rows) / np.maximum(seen[kept], 1)).astype(np.float32)
        self.directions = np.eye(len(kept), dtype=np.float32)
        if len(kept):
            terms = self._terms(rows)
            values, vectors = np.linalg.eigh(terms.T @ terms)
            self.directions = vectors[:, ::-1][:, :directions].astype(np.float32)
        self.vectors = self._latent(rows)

    def _terms(self, rows) -> np.ndarray:
        out = np.zeros((len(rows), len(self.rarity)), np.float32)
        for i, (codes, weights) in enumerate(rows):
            at = self.column[codes]
            out[i, at[at >= 0]] = weights[at >= 0]
        out *= self.rarity
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def _latent(self, rows) -> np.ndarray:
        out = self._terms(rows) @ self.directions
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, rows) -> np.ndarray:
        """Share of the vote for label 1. Without terms it is the labels' mean."""
        if not len(self.labels) or not len(rows):
            return np.full(len(rows), self.prior)
        near = self._latent(rows) @ self.vectors.T
        count = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = np.exp(self.sharpness * (np.take_along_axis(near, top, axis=1) - 1))
        weight *= np.take_along_axis(near, top, axis=1) > 1e-6
        return (((weight * self.labels[top]).sum(axis=1) + 1e-6 * self.prior)
                / (weight.sum(axis=1) + 1e-6)).clip(0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                rows_per_class: int = 3000, key: str = "doc_id", text: str = "text") -> NeighbourVote:
    """A vote by at most ``rows_per_class`` labelled documents of each class."""
    def prepare():
        hasher = WordHasher()

        def compute(texts):
            rows = [describe(hasher, t) for t in texts]
            sizes = [len(c) for c, _ in rows]
            return [ragged(np.concatenate([r[0] for r in rows]), sizes, pa.int32()),
                    ragged(np.concatenate([r[1] for r in rows]), sizes, pa.float32())]
        return compute

    sample = labelled_sample(docs, labels, label, rows_per_class, key, text)
    fields = [StructField("terms", ArrayType(IntegerType())), StructField("weights", ArrayType(FloatType()))]
    rows = add_columns(sample, ["text"], fields, prepare, keep=["label"]).collect()
    rows.sort(key=lambda r: (r.label, r.terms, r.weights))
    return NeighbourVote([(np.array(r.terms, np.int32), np.array(r.weights, np.float32)) for r in rows],
                         np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, model: NeighbourVote, text: str = "text",
                  keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, from 0 to 1 (better). A null or blank
    text gets the mean of the labels. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        hasher, vote = WordHasher(), shared.value

        def compute(texts):
            return [pa.array(vote.score([describe(hasher, t) for t in texts]).astype(float), pa.float64())]
        return compute

    return add_columns(docs, [text], [StructField(name, DoubleType())], prepare, keep)
