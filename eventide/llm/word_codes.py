"""Predicting the words of running texts bit by bit from what stands before them.

Frequent words have codes of bits, short ones for the most frequent. All other words
share one code. For each bit of each word of a text, several predictors look up
how often it was set in the same context: in texts of the same kind, after the same
word, after the same two words. Their votes are mixed in the logistic
domain, with learned weights that depend on how often a context was seen. The tables
have a fixed size, so tasks can share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from eventide.llm.shingles import mix

#: The code of words that have none of their own, and of the end of a text.
RARE, END = 0, 1
#: Contexts that bits are looked up in, and places in the table of each.
CONTEXTS, PLACES = 3, 1 << 18
#: How many words have codes of their own; all codes fit into two bytes.
MOST_WORDS = (1 << 16) - 2
#: Words that are mixed with the same weights, and how many steps of doubling tell how well a context is known.
AT_ONCE, LEVELS = 1 << 17, 16
#: The smallest weight.
LEAST = 0.001
#: Words whose bits are looked up together.
CACHED = 1 << 13


class WordCodes:
    """Codes for words, known by their hashes ``keys``, from how often each occurs (``counts``,
    never rising). ``rare`` and ``ends`` say how often another word and the end of a text do."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, rare: int, ends: int):
        order = np.argsort(keys)
        self.keys, self.codes = keys[order], order.astype(np.int32) + 2
        self.owners = np.concatenate([[0, 0], keys]).astype(np.int64)
        self.guesses = np.full(1 << 20, RARE, np.int32)  # by the last bits of a hash
        self.guesses[keys & (len(self.guesses) - 1)] = np.arange(len(keys)) + 2
        self.counts = np.concatenate([[rare, ends], counts]).astype(np.int64)
        self._build()

    def _build(self) -> None:
        """Huffman's codes: the two rarest nodes become one until a single one is left."""
        n = len(self.counts)
        leaves = np.argsort(self.counts, kind="stable")
        weights, merged = self.counts[leaves].tolist(), []
        parent, bit = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.uint8)
        leaf = inner = 0
        for node in range(n, 2 * n - 1):
            weight = 0
            for side in (0, 1):
                if inner == len(merged) or leaf < n and weights[leaf] <= merged[inner]:
                    child, weight, leaf = leaves[leaf], weight + weights[leaf], leaf + 1
                else:
                    child, weight, inner = n + inner, weight + merged[inner], inner + 1
                parent[child], bit[child] = node, side
            merged.append(weight)
        at, owner, found = np.arange(n), np.arange(n), []
        while len(at):  # one bit of every code at a time, from its end
            place = (parent[at] - n) * 0x9E3779B1 % PLACES  # different for different nodes
            found.append((owner, 2 * place + bit[at]))
            more = parent[at] < 2 * n - 2
            at, owner = parent[at][more], owner[more]
        self.sizes = np.bincount(np.concatenate([owner for owner, _ in found]), minlength=n).astype(np.uint8)
        self.steps = np.zeros((len(found), n), np.int64)  # for each bit of a word twice its node's place, and the bit
        for step, (owner, place) in zip(self.steps, found):
            step[owner] = place

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The code of each word."""
        codes = self.guesses.take(keys & (len(self.guesses) - 1))
        missed = np.flatnonzero(self.owners.take(codes) != keys)
        unsure = missed[codes[missed] != RARE]  # another word has the same guess
        codes[missed] = RARE
        if len(unsure):
            at = np.minimum(np.searchsorted(self.keys, keys[unsure]), len(self.keys) - 1)
            codes[unsure] = np.where(self.keys[at] == keys[unsure], self.codes[at], np.int32(RARE))
        return codes

    def contexts(self, words: np.ndarray, lengths: np.ndarray, kinds: np.ndarray) -> list[np.ndarray]:
        """For every context the place that each word of some texts has there, given the codes of all their
        words, the number of words and the kind of each. Bits of the word lie at ``places ^ step``."""
        before = np.concatenate([[END, END], words]).astype(np.uint64)
        last, second = before[1:-1], before[:-2].copy()
        second[np.cumsum(lengths) - lengths] = END  # a text knows nothing of the one before it
        hashed = lambda context: 2 * (mix(context) % np.uint64(PLACES)).astype(np.int64)
        return [np.repeat(hashed(kinds.astype(np.uint64) + np.uint64(1)), lengths),
                hashed(last + np.uint64(1 << 30)), hashed((last << np.uint64(32)) + second)]

    def places(self, words: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, Iterator[list[np.ndarray]]]]:
        """For a few words at a time, so that they stay in the processor's cache: their order, those with the
        longest codes first, and one bit after another where each context counts it (twice its place, and the
        bit). Fewer and fewer words of that order have one more bit."""
        for start in range(0, len(words), CACHED):
            some = words[start:start + CACHED]
            order = np.argsort(~self.sizes[some], kind="stable")
            left = len(some) - np.cumsum(np.bincount(self.sizes[some]))
            yield order + start, self._bits(some[order], [context[order + start] for context in contexts], left[left > 0].tolist())

    def _bits(self, words: np.ndarray, contexts: list[np.ndarray], left: list[int]) -> Iterator[list[np.ndarray]]:
        for step, n in zip(self.steps, left):
            bits = step.take(words[:n], mode="clip")
            yield [context[:n] ^ bits for context in contexts]


def count_bits(codes: WordCodes, texts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """How often the bit at each place of each context is 0 and 1."""
    counts, of_kind = np.zeros((CONTEXTS, 2 * PLACES)), {}
    for words, lengths, kinds in texts:
        kind, *contexts = codes.contexts(words, lengths, kinds)
        for place in np.unique(kind).tolist():  # there are few kinds, so their words are counted first
            of_kind[place] = of_kind.get(place, 0) + np.bincount(words[kind == place], minlength=len(codes.counts))
        for start in range(0, len(words), AT_ONCE):
            some = slice(start, start + AT_ONCE)
            found = [places for _, bits in codes.places(words[some], [c[some] for c in contexts]) for places in bits]
            for own, at in zip(counts[1:], zip(*found)):
                own += np.bincount(np.concatenate(at), minlength=2 * PLACES)
    for place, n in of_kind.items():
        for depth, step in enumerate(codes.steps):
            longer = codes.sizes > depth
            counts[0] += np.bincount(place ^ step[longer], n[longer], 2 * PLACES)
    return counts.ravel()


def votes_of(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each place says about the next bit, and which weight of its context that gets."""
    zeros, ones = np.maximum(zeros, 0), np.maximum(ones, 0)
    levels = np.minimum(np.log2(zeros + ones + 1).astype(np.int64), LEVELS - 1)
    return np.log((ones + 0.3) / (zeros + 0.3)), levels + LEVELS * np.arange(CONTEXTS)[:, None]


def against(votes: np.ndarray) -> np.ndarray:
    """The votes (context, place and bit) with the sign that speaks against the bit."""
    return votes * np.tile([1, -1], PLACES)


def learn_weights(codes: WordCodes, counts: np.ndarray, texts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weights (context, level) learned online over texts that ``counts`` was taken from, times the number
    of words, and that number. Each bit is predicted from all others."""
    zeros, ones = counts.reshape(CONTEXTS, PLACES, 2).transpose(2, 0, 1)
    votes, levels = (np.stack(x, axis=-1).reshape(CONTEXTS, -1) for x in zip(votes_of(zeros - 1, ones), votes_of(zeros, ones - 1)))
    size = CONTEXTS * LEVELS
    power = np.bincount(levels.ravel(), counts * votes.ravel() ** 2, size) / max(counts.sum() / CONTEXTS, 1)
    votes, own_level = against(votes).astype(np.float32), (levels % LEVELS).astype(np.uint8)
    weights, seen = np.full(size, 1 / CONTEXTS), 0
    for words, lengths, kinds in texts:
        contexts = codes.contexts(words, lengths, kinds)
        for some in np.array_split(np.arange(len(words)), max(1, round(len(words) / AT_ONCE))):
            some = slice(some[0], some[-1] + 1)
            table = weights.astype(np.float32)[levels] * votes
            step, unsure = np.zeros((CONTEXTS, LEVELS)), 0.0
            for _, bits in codes.places(words[some], [c[some] for c in contexts]):
                for places in bits:
                    said = [own.take(at, mode="clip") for own, at in zip(table, places)]
                    missed = 1 / (1 + np.exp(-total(said)))
                    unsure += float(missed.sum(dtype=float) - np.dot(missed, missed))
                    for own, level, at, vote in zip(step, own_level, places, said):
                        own -= np.bincount(level.take(at, mode="clip"), missed * vote, LEVELS)
            step = step.ravel() / weights  # the votes were weighted
            weights = np.clip(weights + step / (CONTEXTS * unsure * power + 100), LEAST, 2)
        seen += len(words)
    return np.append(seen * weights, seen)


def total(votes: list[np.ndarray]) -> np.ndarray:
    """The sum of all votes for each bit."""
    return np.clip(sum(votes[1:], votes[0]), -14, 14)


class WordMixer:
    """Gives each word of a text its chance after the words before it."""

    def __init__(self, codes: WordCodes, counts: np.ndarray, learned: np.ndarray):
        votes, levels = votes_of(*counts.reshape(CONTEXTS, PLACES, 2).transpose(2, 0, 1))
        self.weights = learned[:-1] / learned[-1] if learned[-1] else np.full(CONTEXTS * LEVELS, 1 / CONTEXTS)
        self.codes, self.table = codes, against(np.repeat(self.weights[levels] * votes, 2, axis=1)).astype(np.float32)

    def chances(self, words: np.ndarray, lengths: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        out = np.empty(len(words))
        for order, bits in self.codes.places(words, self.codes.contexts(words, lengths, kinds)):
            odds = np.ones(len(order))
            for places in bits:
                odds[:len(places[0])] *= 1 + np.exp(total([own.take(at, mode="clip") for own, at in zip(self.table, places)]))
            out[order] = 1 / odds
        return out


def earlier(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of some texts: how often its text had it before, and how many words it had before."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    key = (text << 32) + words
    order = np.argsort(key, kind="stable")
    at = np.arange(len(words))
    first = np.concatenate([[True], np.diff(key[order]) != 0])[:len(words)]
    times = np.empty(len(words), np.int64)
    times[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return times, at - np.repeat(np.cumsum(lengths) - lengths, lengths)
