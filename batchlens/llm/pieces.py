"""Encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the piece they would form, best
first, leftmost first among equals, and merges until no pair forms a piece. Pieces never reach across the start
of a run of spaces, so a text splits there into chunks, and each distinct chunk is merged once. Short chunks take
their merges in step, many at a time, in the same order. Every chunk's ids are held against the sentencepiece library
before they are used; a difference fails the job.
"""

from __future__ import annotations

import functools
import heapq
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.chunks import ALL_SPACED, ArrayCache, Chunks, byte_slices, id_lists
from batchlens.sources.text import read_table

SPACE = "▁"
LONGEST = 32  # characters of a chunk that is merged together with others
RUN = 4096  # bytes of chunks that are checked as one text


class MergeVocabulary:
    """The pieces of a merge-type model, their scores and the fallback to bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        sp = self.library
        special = {i for i in range(sp.vocab_size()) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        pieces = {sp.id_to_piece(i): i for i in range(sp.vocab_size()) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or sp.encode("\u0378") == [sp.unk_id()]:
            raise ValueError("this vocabulary has pieces that reach across spaces, or no fallback to bytes")
        self.ids, self.scores = pieces, {p: -sp.get_score(i) for p, i in pieces.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

        # Many chunks are merged at once on the places of pieces in the order of scores; ``none`` is no piece.
        ranked = sorted(pieces, key=self.scores.__getitem__)
        place, self.none = {p: i for i, p in enumerate(ranked)}, len(ranked)
        self.ranked_ids = np.array([pieces[p] for p in ranked], "<u4")
        self.of_character = np.full(sys.maxunicode + 1, self.none, np.int32)
        for p in filter(lambda p: len(p) == 1, ranked):
            self.of_character[ord(p)] = place[p]
        self.of_character[ord(" ")] = self.of_character[ord(SPACE)]
        pairs = sorted((place[p[:i]] * self.none + place[p[i:]], place[p]) for p in ranked for i in range(1, len(p))
                       if p[:i] in place and p[i:] in place)
        self.pairs, self.formed = np.array([*pairs, (self.none ** 2, self.none)], np.int64).T.copy()
        # Equal for pieces with equal scores.
        self.level = np.unique([*(self.scores[p] for p in ranked), np.inf], return_inverse=True)[1].astype(np.int32)

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk, spaces written as the space symbol."""
        parts: list[str] = list(chunk)
        n, scores = len(parts), self.scores
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(scores[p], i, i + 1, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, piece = heapq.heappop(agenda)
            if not parts[i] or not parts[j] or right[i] != j or parts[i] + parts[j] != piece:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j] = piece, ""
            right[i] = k = right[j]
            if k < n:
                left[k] = i
                if (p := piece + parts[k]) in scores:
                    heapq.heappush(agenda, (scores[p], i, k, p))
            h = left[i]
            if h >= 0 and (p := parts[h] + piece) in scores:
                heapq.heappush(agenda, (scores[p], h, i, p))
        found = []
        for part in filter(None, parts):
            if part in self.ids:
                found.append(self.ids[part])
            else:
                found += [self.bytes[b] for b in part.encode()]
        return found

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that pairs of pieces form."""
        key = left.astype(np.int64) * self.none + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.formed[at], self.none).astype(np.int32)

    def merge_together(self, parts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        """Ids of chunks, given as the pieces of their characters, end to end, and their numbers of characters.

        Chunks of ``n`` parts each merge their best pair, the leftmost among equals, and go on with those of ``n - 1``.
        """
        starts, top = np.cumsum(sizes) - sizes, int(sizes.max(initial=1))
        chunk, left = np.empty(0, np.int64), np.empty((0, top), np.int32)
        pairs = left[:, 1:]
        order, found, counts = [], [], []
        for n in range(top, 0, -1):
            new = np.flatnonzero(sizes == n)
            more = parts[starts[new][:, None] + np.arange(n)]
            chunk, left = np.concatenate([chunk, new]), np.concatenate([left, more])
            pairs = np.concatenate([pairs, self.pair(more[:, :-1], more[:, 1:])])
            going = pairs.min(axis=1, initial=self.none) < self.none
            order.append(chunk[~going])
            found.append(left[~going].ravel())
            counts.append(np.full(len(order[-1]), n))
            if n == 1:
                break
            chunk, left, pairs = chunk[going], left[going], pairs[going]
            at, row, column = self.level[pairs].argmin(axis=1), np.arange(len(chunk)), np.arange(n - 1)
            best = pairs[row, at]
            left = np.where(column <= at[:, None], left[:, :-1], left[:, 1:])
            left[row, at] = best
            pairs = np.where(column[:-1] < at[:, None], pairs[:, :-1], pairs[:, 1:])
            i = np.flatnonzero(at > 0)
            pairs[i, at[i] - 1] = self.pair(left[i, at[i] - 1], best[i])
            i = np.flatnonzero(at < n - 2)
            pairs[i, at[i]] = self.pair(best[i], left[i, at[i] + 1])
        ids = id_lists(self.ranked_ids[np.concatenate(found)], np.cumsum(np.concatenate(counts)))
        return ids.take(pa.array(np.argsort(np.concatenate(order))))

    def encode(self, chunks: pa.StringArray) -> list[pa.Array]:
        """Ids of chunks as little-endian 32-bit integers, checked against the library."""
        texts = chunks.to_pylist()
        parts = self.of_character[np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        unknown = np.diff(np.concatenate([[0], np.cumsum(parts == self.none)])[np.concatenate([[0], np.cumsum(sizes)])])
        short = (unknown == 0) & (sizes <= LONGEST)
        others = [np.array(self.merge(texts[i].replace(" ", SPACE)), "<u4").tobytes() for i in np.flatnonzero(~short)]
        merged = self.merge_together(parts[np.repeat(short, sizes)], sizes[short])
        ids = pa.concat_arrays([merged, pa.array(others, pa.binary())]).take(pa.array(np.argsort(np.argsort(~short, kind="stable"))))
        self.check(chunks, ids)
        return [ids]

    def check(self, chunks: pa.StringArray, ids: pa.BinaryArray) -> None:
        """Fails if the library gives other ids. Chunks are joined for it, but for those that end in a space."""
        open_end = pa.compute.ends_with(chunks, " ")
        closed = pa.compute.invert(open_end)
        words, of_words = chunks.filter(closed), ids.filter(closed)
        runs = [("".join(words.slice(a, b - a).to_pylist()), b"".join(of_words.slice(a, b - a).to_pylist()))
                for a, b in byte_slices(words, RUN)]
        # The library puts a space before what it encodes, unless that is empty.
        runs += [x for x in zip(chunks.filter(open_end).to_pylist(), ids.filter(open_end).to_pylist()) if x[0] != " "]
        for (text, own), other in zip(runs, self.library.encode([t[1:] for t, _ in runs], num_threads=1), strict=True):
            if own != np.array(other, "<u4").tobytes():
                raise ValueError(f"ids of {text[:60]!r} differ from the sentencepiece library's")


def encode_texts(cache: ArrayCache, texts: pa.Array) -> pa.BinaryArray:
    """Ids of each text. Encoding puts a space before a text, which ``texts`` must have, and splits it before each run
    of spaces."""
    chunks = Chunks(texts, ALL_SPACED)
    return chunks.joined(*cache.find(chunks.distinct))


def spaced(text):
    """A text column as :func:`encode_texts` takes it: with a space before it, and the space symbol as a space."""
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), F.replace(text, F.lit(SPACE), F.lit(" ")))).otherwise("")


@functools.cache
def piece_encoder(model_file: str):
    """The chunk cache and the library's processor; one per process."""
    vocabulary = MergeVocabulary(model_file)
    return ArrayCache(vocabulary.encode), vocabulary.library


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of each text, ids with the begin and end ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and every row gives one row. ``ids`` holds
    little-endian unsigned 32-bit integers, ``decoded`` is the text that the library decodes them to. A NULL or
    empty text has the begin and end ids only and decodes to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, sp = piece_encoder(model_file)
        begin, end = (i.to_bytes(4, "little") for i in (sp.bos_id(), sp.eos_id()))
        for batch in batches:
            for a, b in byte_slices(batch.column(1), 4 << 20):
                found = encode_texts(cache, batch.column(1).slice(a, b - a))
                ids = [begin + x.as_py() + end for x in found]
                decoded = sp.decode([np.frombuffer(x, "<u4").tolist() for x in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), spaced(F.col("text")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_pieces(read_table(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model")
    return coded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
