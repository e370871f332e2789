"""Minimal perfect hashing: every key of a fixed set gets a number of its own, from 0 without gaps.

A key tries one place in a row of bits. Keys that are alone in their place set the bit; the others try again in a
shorter row, until none is left. A key's number is the count of bits set before its own. The keys are kept in the order
of their numbers, which tells keys of the set from others.

Keys are dealt over 256 buckets by their hash. Each is built by itself, and any run of buckets is one hash function.
"""

from __future__ import annotations

import numpy as np

from batchlens.llm.words import mixed

BUCKETS = 256
PLACES = 2  # bits for each key that is left


def bucket_of(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.view(np.uint64)) >> np.uint64(56)).astype(np.int64)


def place_of(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mixed(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            % np.asarray(size).astype(np.uint64)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the rows of one bucket, their bits as 64-bit words, and the distinct ``keys`` by number."""
    sizes, rows, order = [], [], []
    while len(keys):
        sizes.append(-(-PLACES * len(keys) // 64) * 64)
        place = place_of(keys, len(sizes) - 1, sizes[-1])
        alone = np.bincount(place, minlength=sizes[-1]) == 1
        rows.append(alone)
        own = alone[place]
        order.append(keys[own][np.argsort(place[own])])
        keys = keys[~own]
    if not rows:
        return [], np.empty(0, np.uint64), keys
    return sizes, np.packbits(np.concatenate(rows), bitorder="little").view(np.uint64), np.concatenate(order)


class PairHash:
    """The hash function of buckets ``first`` and after, each given as :func:`build` returns it."""

    def __init__(self, first: int, buckets: list[tuple[list[int], np.ndarray, np.ndarray]]):
        self.first, self.n = first, len(buckets)
        levels = max((len(sizes) for sizes, _, _ in buckets), default=0)
        self.sizes = np.zeros((levels, self.n), dtype=np.int64)
        for i, (sizes, _, _) in enumerate(buckets):
            self.sizes[:len(sizes), i] = sizes
        starts = np.cumsum(self.sizes.T.ravel()) - self.sizes.T.ravel()
        self.starts = starts.reshape(self.n, levels).T
        self.words = np.concatenate([np.empty(0, np.uint64), *(words for _, words, _ in buckets)])
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.keys = np.concatenate([np.empty(0, np.int64), *(keys for _, _, keys in buckets)])

    def held(self, keys: np.ndarray) -> np.ndarray:
        """Which keys fall into these buckets."""
        bucket = bucket_of(keys) - self.first
        return (bucket >= 0) & (bucket < self.n)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``, all from the set; others fail."""
        found, left, bucket = np.full(len(keys), -1), np.arange(len(keys)), bucket_of(keys) - self.first
        for level in range(len(self.sizes)):
            size = self.sizes[level][bucket[left]]
            if not size.all():
                break  # a key that no row has room for
            at = self.starts[level][bucket[left]] + place_of(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            below = word[own] & ((np.uint64(1) << bit[own]) - np.uint64(1))
            found[left[own]] = self.before[at[own] >> 6] + np.bitwise_count(below)
            left = left[~own]
            if not len(left):
                break
        if len(left) or not np.array_equal(self.keys[found], keys):
            raise KeyError("a key that is not in the set")
        return found
