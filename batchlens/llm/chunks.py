"""Token ids of texts, looked up chunk by chunk.

A subword encoder works on words: it never joins symbols across a break between them. Encoding each
distinct chunk once and looking the rest up gives the ids of the whole text at a fraction of the cost.
Texts are cut and their chunks numbered in Arrow, so Python only sees the distinct ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_code = np.arange(256)
# Bytes that surely end a character other than white space. Those of some letters are left out, as white space
# ends in them too; a text is then cut into fewer chunks, which is as right.
SOLID = ((_code > 0x20) & (_code < 0x7F)) | ((_code > 0x8A) & ~np.isin(_code, [0x9F, 0xA0, 0xA8, 0xA9, 0xAF]))


def before_spaces(after: np.ndarray) -> np.ndarray:
    """Breaks before a space that follows one of the bytes ``after``: a row for the byte before, a column for the next."""
    return after[:, None] & (_code == 0x20)


SPACED, ALL_SPACED = before_spaces(SOLID), before_spaces(_code != 0x20)


class ArrayCache:
    """What ``encode`` makes of each chunk, for the ``limit`` chunks used last, without an object per chunk.

    ``encode`` turns an Arrow array of chunks into arrays with a value for each. The limit changes speed, never results.
    """

    def __init__(self, encode: Callable[[pa.StringArray], list[pa.Array]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self.chunks = pa.array([], pa.string())
        self.found = encode(self.chunks)

    def find(self, chunks: pa.StringArray) -> list[pa.Array]:
        """The results for distinct ``chunks``."""
        at = pa.compute.index_in(chunks, value_set=self.chunks)
        missing = at.is_null()
        at, new = at.fill_null(0).to_numpy().copy(), missing.to_numpy(zero_copy_only=False)
        used = np.zeros(len(self.chunks), dtype=bool)
        used[at[~new]] = True
        at[new] = len(self.chunks) + np.arange(new.sum())
        pool = [pa.concat_arrays(x) for x in zip(self.found, self.encode(chunks.filter(missing)), strict=True)]
        found = [x.take(pa.array(at)) for x in pool]
        # Those just used come first, so that the ones beyond the limit are the longest unused.
        rest = pa.array(np.flatnonzero(~used)[:max(0, self.limit - len(chunks))])
        self.chunks = pa.concat_arrays([chunks, self.chunks.take(rest)])
        self.found = [pa.concat_arrays([x, y.take(rest)]) for x, y in zip(found, self.found)]
        return found


class Chunks:
    """The chunks of an Arrow array of texts, by default each cut before every run of spaces that follows something else.

    ``distinct`` lists them once, ``codes`` names them in the order of the texts, and text ``i`` has those from
    ``bounds[i]`` up to ``bounds[i + 1]``. An empty text has none. ``breaks`` says between which two bytes a chunk
    ends, ``read_as`` which byte each byte value stands for.
    """

    def __init__(self, texts: pa.Array, breaks: np.ndarray = SPACED, read_as: np.ndarray | None = None):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        data = data if read_as is None else read_as[data]
        offsets = offsets - offsets[0]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = breaks.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut[offsets] = True
        starts = np.flatnonzero(cut).astype(np.int32)  # the last one is the end of all texts
        self.bounds = np.searchsorted(starts, offsets)
        chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        coded = chunks.dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices

    def joined(self, encoded: list[bytes] | pa.BinaryArray) -> pa.BinaryArray:
        """One value per text: what ``encoded`` has for its chunks, end to end."""
        parts = pa.array(encoded, pa.binary()).take(self.codes)
        ends = np.frombuffer(parts.buffers()[1], np.int32)[self.bounds] if len(parts) else np.zeros_like(self.bounds)
        return pa.BinaryArray.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, pa.py_buffer(ends.astype(np.int32)), parts.buffers()[2]])


def slices(texts: list[str], chars: int = 2_000_000):
    """Runs of ``texts`` of about ``chars`` characters, so memory does not grow with an Arrow batch."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def byte_slices(texts: pa.Array, size: int = 1 << 20):
    """Runs of an Arrow array of texts or bytes of about ``size`` bytes, so memory does not grow with the array."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size)))
        yield start, min(end, len(texts))
        start = end


def id_lists(ids: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``ids``, cut into one value up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * np.int32(ids.itemsize)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
