"""Byte-pair merging of many short symbol sequences at once.

A batch of sequences is held as one flat array of symbols with the sequence
each symbol belongs to. Every step looks up the rank of all neighbouring pairs,
finds the lowest rank of each sequence and applies that merge in all sequences
together, until no sequence has a pair left that may merge.
"""

from __future__ import annotations

import heapq

import numpy as np

NONE = np.int64(2**62)


class PairMerges:
    """A merge table: pair of symbols -> rank and merged symbol.

    Ranks order the merges: the lowest goes first, and the leftmost pair first
    among equal ranks. ``span`` is larger than any symbol.
    """

    def __init__(self, left, right, rank, merged, span: int):
        key = np.asarray(left, np.int64) * span + np.asarray(right, np.int64)
        order = np.argsort(key, kind="stable")
        self.keys = key[order]
        self.ranks = np.asarray(rank, np.int64)[order]
        self.merged = np.asarray(merged, np.int64)[order]
        self.span = span

    def _pairs(self, flat: np.ndarray, owner: np.ndarray, at: np.ndarray):
        """Rank and result of merging each symbol in ``at`` with the next one."""
        inside = at < len(flat) - 1
        after = np.where(inside, at + 1, at)
        key = flat[at] * self.span + flat[after]
        found = np.searchsorted(self.keys, key)
        found[found == len(self.keys)] = 0
        known = inside & (owner[at] == owner[after]) & (self.keys[found] == key)
        return np.where(known, self.ranks[found], NONE), self.merged[found]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols of all sequences, and the new length of each."""
        count = len(lengths)
        owner = np.repeat(np.arange(count), lengths)
        source = np.asarray(symbols, np.int64)
        flat = source.copy()
        starts = np.concatenate([[0], np.cumsum(lengths)])
        last = np.full(count, -1, np.int64)
        done_owner, done_flat, one_by_one = [], [], []
        rank, result = self._pairs(flat, owner, np.arange(len(flat)))
        while len(flat):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(rank, first)
            who = owner[first]
            # A rank that doesn't rise means that the order within one sequence
            # matters; such rare sequences are merged pair by pair.
            odd = (lowest != NONE) & (lowest <= last[who])
            one_by_one.extend(who[odd].tolist())
            last[who] = lowest
            size = np.diff(np.append(first, len(flat)))
            ended = np.repeat((lowest == NONE) & ~odd, size)
            done_owner.append(owner[ended])
            done_flat.append(flat[ended])
            goes_on = ~(ended | np.repeat(odd, size))
            hit = np.flatnonzero(goes_on & (rank == np.repeat(lowest, size)))
            if not len(hit):
                break
            # of touching pairs, as in "aaa", every second one merges
            run = np.concatenate([[True], np.diff(hit) != 1])
            begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - begin) % 2 == 0]
            flat[hit] = result[hit]
            goes_on[hit + 1] = False
            changed = np.zeros(len(flat), bool)
            changed[hit] = True
            flat, owner, rank, result, changed = (
                x[goes_on] for x in (flat, owner, rank, result, changed))
            changed[:-1] |= changed[1:]
            now = np.flatnonzero(changed)
            rank[now], result[now] = self._pairs(flat, owner, now)
        for i in one_by_one:
            merged = self.apply_one(source[starts[i]:starts[i + 1]].tolist())
            done_flat.append(np.array(merged, np.int64))
            done_owner.append(np.full(len(merged), i))
        if not done_flat:
            return np.zeros(0, np.int64), np.zeros(count, np.int64)
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_flat)[order], np.bincount(owner, minlength=count)

    def apply_one(self, symbols: list[int]) -> list[int]:
        """One sequence, pair by pair: lowest rank first, then leftmost."""
        symbols = list(symbols)
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j < 0:
                return
            key = symbols[i] * self.span + symbols[j]
            at = int(np.searchsorted(self.keys, key))
            if at < len(self.keys) and self.keys[at] == key:
                heapq.heappush(heap, (int(self.ranks[at]), i, symbols[i], symbols[j],
                                      int(self.merged[at])))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]
