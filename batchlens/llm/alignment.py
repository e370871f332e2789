"""Where two tokenizers agree on a corpus: groups of tokens that cover the same bytes, and which ids go together.

Both tokenizers cut the same bytes. Where tokens of both end together, a group ends. Two tokens are linked where their
bytes overlap, and a link counts for its pair of ids across the whole corpus.

The distinct pairs of ids get numbers from a minimal perfect hash. Every task then counts into one dense vector, and
the vectors are added up in a tree. A second pass over the texts aligns them again and looks up the totals. Pairs
beyond ``PAIRS_AT_ONCE`` are counted and looked up in further passes, so what goes to every task has a fixed size.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.chunks import SOLID, ArrayCache, Chunks, byte_slices, id_lists
from batchlens.llm.pair_hash import BUCKETS, PairHash, bucket_of, build
from batchlens.llm.storage import stored
from batchlens.sources.text import read_table

PAIRS_AT_ONCE = 1 << 22
BLOCK = 1 << 16  # counts in one piece of a vector
FAN = 16  # vectors that one task adds up
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"
RUN = 4096  # bytes of chunks that are encoded as one text
SPACE = "▁"


def byte_level() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenPair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        code = byte_level()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id(SPACE)
        self.lengths = tuple(np.array([len(x) for x in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.cache = ArrayCache(self.encode)

    def encode(self, chunks: pa.StringArray) -> list[pa.Array]:
        """Ids by both, 4 bytes each, and whether either's bytes differ from the chunk's.

        Chunks are encoded as they would follow each other in a text, many at a time. Where a chunk may end in white
        space, or the bytes of such a run don't come back, each is encoded alone.
        """
        offsets = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset:chunks.offset + len(chunks) + 1]
        data = np.frombuffer(chunks.buffers()[2] or b"", np.uint8)
        alone = ~((data[offsets[:-1]] == 0x20) & SOLID[data[offsets[1:] - 1]])
        places = np.flatnonzero(~alone)
        together = chunks.take(pa.array(places))
        runs = list(byte_slices(together, RUN))
        texts = ["".join(together.slice(i, j - i).to_pylist()) for i, j in runs]
        order, found = [], ([], [])
        for (i, j), text, a, b in zip(runs, texts, self.a.encode_batch_fast(texts, add_special_tokens=False),
                                      self.b.encode([t[1:] for t in texts], num_threads=1), strict=True):
            place, raw = places[i:j], text.encode()
            ends = np.cumsum(offsets[place + 1] - offsets[place])
            both = [cut_ids(ids, raw, ends, *tokens) for ids, tokens in zip(
                (a.ids, b), zip((self.bytes_a, self.bytes_b), self.lengths))]
            if any(x is None for x in both):
                alone[place] = True
                continue
            order.append(place)
            for x, parts in zip(both, found):
                parts.append(x)
        rest = np.flatnonzero(alone)
        a, b, differs = zip(*each) if (each := self.encode_each(chunks.take(pa.array(rest)).to_pylist())) else ((), (), ())
        back = pa.array(np.argsort(np.concatenate([*order, rest])))
        same = pa.array(np.zeros(len(chunks) - len(rest), dtype=bool))
        return [pa.concat_arrays([*x, pa.array(y, kind)]).take(back) for x, y, kind in (
            (found[0], a, pa.binary()), (found[1], b, pa.binary()), ([same], differs, pa.bool_()))]

    def encode_each(self, chunks: list[str]) -> list[tuple[bytes, bytes, bool]]:
        found = []
        # The second library puts a space before what it encodes, unless that is empty.
        both = zip(chunks, self.a.encode_batch_fast(chunks, add_special_tokens=False),
                   self.b.encode([c[1:] for c in chunks], num_threads=1), strict=True)
        for chunk, a, b in both:
            a, b, text = a.ids, b if chunk != " " else [self.space], chunk.encode()
            differs = b"".join([self.bytes_a[i] for i in a]) != text or b"".join([self.bytes_b[i] for i in b]) != text
            found.append((np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes(), differs))
        return found


def cut_ids(ids: list[int], text: bytes, ends: np.ndarray, tokens: list[bytes], lengths: np.ndarray) -> pa.Array | None:
    """The ids of ``text``, a value up to each of ``ends``; None if their bytes differ or a token reaches across an end."""
    if b"".join([tokens[i] for i in ids]) != text:
        return None
    ids = np.array(ids, "<u4")
    token_ends = np.cumsum(lengths[ids])
    last = np.searchsorted(token_ends, ends)
    return id_lists(ids, last + 1) if (token_ends[last] == ends).all() else None


@functools.cache
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    """One per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenPair(byte_file, piece_file)


@functools.cache
def marked_numbers(n: int) -> pa.BinaryArray:
    """The numbers below ``n`` as decimal text, each with a comma, a bar and a semicolon after it."""
    return pa.array([b"%d%c" % (i, mark) for i in range(n) for mark in b",|;"], pa.binary())


class Alignment:
    """Tokens of several texts, end to end. ``a`` and ``b`` have their ids, a text's bytes are the same by both."""

    def __init__(self, a: pa.Array, b: pa.Array, length_a: np.ndarray, length_b: np.ndarray):
        self.a, self.ends_a, tokens_a = self.read(a, length_a)
        self.b, self.ends_b, tokens_b = self.read(b, length_b)
        self.n_a, self.n_b = np.diff(tokens_a), np.diff(tokens_b)
        texts = np.concatenate([[0], self.ends_a])[tokens_a]  # where each text's bytes end
        mark = np.zeros(int(texts[-1]) + 1, dtype=np.uint8)
        mark[self.ends_a] |= 1
        mark[self.ends_b] |= 2
        links = np.flatnonzero(mark)  # each stretch between two ends is one link
        mark = mark[links]
        is_a, is_b = mark & 1, mark >> 1
        self.link_a = self.a[np.cumsum(is_a, dtype=np.int64) - is_a]
        self.link_b = self.b[np.cumsum(is_b, dtype=np.int64) - is_b]
        self.links = np.searchsorted(links, texts, "right")
        both = mark == 3
        self.common = links[both]
        group = np.cumsum(both) - both
        self.group_a, self.group_b = group[is_a > 0], group[is_b > 0]
        self.groups = np.searchsorted(self.common, texts, "right")

    @staticmethod
    def read(ids: pa.Array, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
        found = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view("<u4").astype(np.int64)
        return found, np.cumsum(length[found]), (offsets - offsets[0]) // 4

    def pairs(self) -> np.ndarray:
        return self.link_a << 32 | self.link_b

    def per_text(self, of_links: np.ndarray) -> np.ndarray:
        """Sums of a value of each link."""
        return np.diff(np.concatenate([[0], np.cumsum(of_links, dtype=np.int64)])[self.links])

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; '' for texts without tokens."""
        in_a, in_b = (np.bincount(x, minlength=len(self.common) + 1) for x in (self.group_a, self.group_b))
        place_a = np.arange(len(self.a)) + (np.cumsum(in_b) - in_b)[self.group_a]
        place_b = np.arange(len(self.b)) + np.cumsum(in_a)[self.group_b]
        cells = np.empty(len(self.a) + len(self.b), dtype=np.int32)
        cells[place_a] = self.a * 3 + (np.diff(self.group_a, append=-1) != 0)
        cells[place_b] = self.b * 3 + (np.diff(self.group_b, append=-1) != 0) * 2
        written = marked_numbers(1 << int(cells.max(initial=0) // 3).bit_length()).take(pa.array(cells))
        text = memoryview(written.buffers()[2] or b"")
        ends = np.frombuffer(written.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])] \
            if len(written) else np.zeros(len(self.n_a) + 1, np.int32)
        return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Every text's ids by both tokenizers, with the figures that need no other text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(byte_file, piece_file)
        for batch in batches:
            for i, j in byte_slices(batch.column(1), 2 << 20):
                chunks = Chunks(batch.column(1).slice(i, j - i))
                a, b, differs = pair.cache.find(chunks.distinct)
                bad = differs.to_numpy(zero_copy_only=False)[chunks.codes.to_numpy()]
                whole = pa.array(np.diff(np.concatenate([[0], np.cumsum(bad)])[chunks.bounds]) == 0)
                none = pa.scalar(b"", pa.binary())
                a, b = (pa.compute.if_else(whole, chunks.joined(x), none) for x in (a, b))
                for k, m in byte_slices(a):
                    found = Alignment(a.slice(k, m - k), b.slice(k, m - k), *pair.lengths)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i + k, m - k), *(pa.array(x, pa.int64()) for x in (
                            found.n_a, found.n_b, np.diff(found.groups), np.diff(found.links))),
                         pa.array(found.digests(), pa.string()), a.slice(k, m - k), b.slice(k, m - k)],
                        names=[c.split()[0] for c in ALIGNED.split(", ")])

    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(scan, ALIGNED)


def alignments(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, Alignment]]:
    """The texts of ``batch`` aligned again from their stored ids, a few megabytes at a time."""
    a, b = batch.column("a"), batch.column("b")
    for i, j in byte_slices(a):
        yield i, j, Alignment(a.slice(i, j - i), b.slice(i, j - i), *lengths)


def distinct_pairs(texts: DataFrame, lengths) -> DataFrame:
    """``bucket, pair`` of all linked ids."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty(0, np.int64)
        for batch in batches:
            for _, _, x in alignments(batch, lengths.value):
                found = np.union1d(found, x.pairs())
        for i in range(0, len(found), BLOCK):
            part = found[i:i + BLOCK]
            yield pa.RecordBatch.from_arrays([pa.array(bucket_of(part), pa.int32()), pa.array(part)],
                                             names=["bucket", "pair"])

    return texts.select("a", "b").mapInArrow(scan, "bucket int, pair long").distinct()


def hash_buckets(pairs: DataFrame) -> DataFrame:
    """``bucket, n, sizes, bits, keys``: the hash function of each bucket."""

    def make(table: pa.Table) -> pa.Table:
        sizes, bits, keys = build(table.column("pair").to_numpy())
        return pa.table({"bucket": table.column("bucket")[:1], "n": pa.array([len(keys)], pa.int64()),
                         "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": pa.array([bits.tobytes()], pa.binary()),
                         "keys": pa.array([keys.tobytes()], pa.binary())})

    return pairs.groupBy("bucket").applyInArrow(make, "bucket int, n long, sizes array<long>, bits binary, keys binary")


def counted(texts: DataFrame, lengths, numbering) -> np.ndarray:
    """How many links each pair of ``numbering`` has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = numbering.value
        vector = np.zeros(len(pairs.keys), dtype=np.int64)
        for batch in batches:
            for _, _, x in alignments(batch, lengths.value):
                keys = x.pairs()
                vector += np.bincount(pairs.numbers(keys[pairs.held(keys)]), minlength=len(vector))
        for i in range(0, len(vector), BLOCK):
            if vector[i:i + BLOCK].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i // BLOCK]), pa.array([TaskContext.get().partitionId()], pa.int64()),
                     pa.array([vector[i:i + BLOCK].tobytes()], pa.binary())], names=["block", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
        return pa.table({"block": table.column("block")[:1], "part": table.column("part")[:1],
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block long, part long, counts binary"
    vectors = stored(texts.select("a", "b").mapInArrow(count, schema), "pair_counts")
    parts = vectors.agg(F.max("part")).first()[0] or 0
    while parts:
        vectors = vectors.withColumn("part", F.expr(f"part div {FAN}")).groupBy("block", "part").applyInArrow(add, schema)
        parts //= FAN
    found = np.zeros(len(numbering.value.keys), dtype=np.int64)
    for block, _, counts in vectors.collect():
        found[block * BLOCK:][:len(counts) // 8] = np.frombuffer(counts, np.int64)
    return found


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a SentencePiece one (B) match in each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and every row gives one row. Both tokenizers see
    the text with a space before it. Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose
    pair is the most frequent one of its B id in the corpus, ties included), ``count_sum`` (the links' corpus counts,
    summed), ``groups_sha256`` and the ids ``a`` and ``b``, as little-endian 32-bit integers. NULL and empty texts, and
    those that a tokenizer doesn't keep byte by byte, have no tokens: all figures are 0 and the digest is ''.
    """
    spark = docs.sparkSession
    texts = stored(aligned(docs, byte_file, piece_file), "aligned_texts")
    lengths = spark.sparkContext.broadcast(token_pair(byte_file, piece_file).lengths)
    functions = stored(hash_buckets(distinct_pairs(texts, lengths)), "pair_buckets")

    # Runs of buckets with a bounded number of pairs.
    sizes = dict(functions.select("bucket", "n").collect())
    share = sum(sizes.values()) // PAIRS_AT_ONCE + 1
    held = [x * share // (sum(sizes.values()) + 1) for x in accumulate(sizes.get(i, 0) for i in range(BUCKETS))]
    runs = [[i for i in range(BUCKETS) if held[i] == k] for k in sorted(set(held))]

    def numbering(run: list[int]):
        rows = {r.bucket: r for r in functions.where(F.col("bucket").between(run[0], run[-1])).collect()}
        empty = ([], np.empty(0, np.uint64), np.empty(0, np.int64))
        return spark.sparkContext.broadcast(PairHash(run[0], [
            (r.sizes, np.frombuffer(r.bits, np.uint64), np.frombuffer(r.keys, np.int64)) if (r := rows.get(i)) else empty
            for i in run]))

    best = np.zeros(len(lengths.value[1]), dtype=np.int64)
    passes = []
    for run in runs:
        pairs = numbering(run)
        counts = counted(texts, lengths, pairs)
        np.maximum.at(best, pairs.value.keys & 0xFFFFFFFF, counts)
        passes.append((pairs, spark.sparkContext.broadcast(counts)))
    best = spark.sparkContext.broadcast(best)

    found = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number, (pairs, counts) in enumerate(passes):
        if number:
            found = stored(found, "counted_texts")
        found = found.mapInArrow(lookup(lengths, pairs, counts, best), found.schema)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "a", "b")


def lookup(lengths, pairs, counts, best):
    """Adds what the pairs of one hash function have to ``n_best`` and ``count_sum``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, total, most = pairs.value, counts.value, best.value
        for batch in batches:
            for i, j, x in alignments(batch, lengths.value):
                keys = x.pairs()
                held = numbers.held(keys)
                of_link = np.zeros(len(keys), dtype=np.int64)
                of_link[held] = total[numbers.numbers(keys[held])]
                part = batch.slice(i, j - i)
                for name, values in (("n_best", held & (of_link == most[x.link_b])), ("count_sum", of_link)):
                    at = part.schema.get_field_index(name)
                    part = part.set_column(at, name, pa.array(part.column(at).to_numpy() + x.per_text(values)))
                yield part

    return scan


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligns both tokenizers on every document; see :func:`align_tokenizers`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                             f"{folder}/piece_bpe_32k.model")
    return found.drop("a", "b")
