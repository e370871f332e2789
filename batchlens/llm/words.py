"""Hashes of the words of a text, computed on its UTF-8 bytes without making a string per word.

Each word's hash is a polynomial over its bytes, read off prefix sums, so a whole text takes a few array
operations. A-Z count as a-z. Equal words have equal hashes; with 64 bits, unequal ones practically never do.
"""

from __future__ import annotations

import functools

import numpy as np

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_code = np.arange(256)
# Words of digits, letters and everything beyond ASCII.
ALPHANUMERIC = (_code >= 0x80) | ((_code >= 0x30) & (_code <= 0x39)) | ((_code | 0x20 >= 0x61) & (_code | 0x20 <= 0x7A)
                                                                      & (_code >= 0x41) & (_code <= 0x7A))
# Words of everything but space and the controls from tab to carriage return.
UNSPACED = ~((_code == 0x20) | ((_code >= 0x09) & (_code <= 0x0D)))


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits spread, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@functools.cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def word_hashes(text: bytes, kind: np.ndarray = UNSPACED) -> np.ndarray:
    """One hash per word of ``text``, in order. ``kind`` says which byte values belong to words."""
    data = np.frombuffer(text, dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and kind[data[end - 1]]:  # never cut inside a word
            more = np.flatnonzero(~kind[data[end:end + BLOCK]])
            end += int(more[0]) + 1 if len(more) else min(BLOCK, len(data) - end)
        found.append(_block_hashes(data[at:end], kind))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _block_hashes(data: np.ndarray, kind: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = kind[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(1 << max(16, int(len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i:len(words) - n + 1 + i]
    return mixed(total)
