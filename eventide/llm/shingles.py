"""Words and word windows of a text as 64-bit hashes, for whole texts at once.

A word is a run of bytes other than the ASCII white-space characters.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20240607))
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(int(_rng.integers(2**61, 2**62)) | 1)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Keeps the powers of the hash base, which grow with the longest text."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _reserve(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 2 * len(self.powers))
            back = np.uint64(pow(int(BASE), -1, 2**64))
            self.powers, self.inverse = (
                np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                for b in (BASE, back))

    def words(self, raw: bytes) -> np.ndarray:
        """One hash per word, in order."""
        data = np.frombuffer(raw, np.uint8)
        self._reserve(len(data) + 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], WHITE[data], [True]])))
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], dtype=np.uint64, out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverse[starts]
                   + (ends - starts).astype(np.uint64))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for i in range(1, size):
        out = out * BASE + words[i:i + count]
    return mix(out)
