"""Long byte strings that occur earlier in the corpus, found through a logarithmic family of suffix arrays.

A full suffix array takes many times the space of its texts. Only strings of 100 bytes or more count here, so a
suffix array need only hold one suffix of each such string: the one whose first 32 bytes have the smallest hash
(3 in 100 suffixes). Suffixes are in the order of those hashes, since nothing needs the order of the alphabet.

Documents come in batches. A batch gets its array, is scanned together with the arrays of the levels before it for
suffixes that both hold, and becomes a level; levels of the same size are merged. Suffixes that occur once are
done. For the others, the whole stretch of text is compared in which a string would choose that suffix: where all
of it is equal, the later ones go at once. What remains is one stretch for each different text. Only where several
share a suffix are their texts brought together, and each string of 100 bytes in them is looked up there. A filter
of a fixed size keeps most of what occurs once from being shuffled; what passes it by chance is compared like the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.decontaminate import fingerprint_filter, passes
from batchlens.llm.storage import packed, stored
from batchlens.llm.words import BYTE_VALUES, mixed, powers
from batchlens.sources.text import read_table

LENGTH = 100
HEAD = 32
WIDTH = LENGTH - HEAD + 1
BATCHES = 4
TOGETHER = 10_000  # texts of one suffix whose strings one task compares
BLOCK = 1 << 20
PLACE = (1 << 24) - 1
VALUES = BYTE_VALUES.copy()
VALUES[ord("A"):ord("Z") + 1] = np.random.default_rng(21).integers(1, 1 << 63, 26, dtype=np.uint64)  # case counts


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


class Hashes:
    """Hashes of any strings in a block of bytes, read off prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(1 << (BLOCK + LENGTH).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * power[:len(data)], out=self.sums[1:])

    def at(self, start: np.ndarray, length) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.inverse[start])

    def each(self, length: int) -> np.ndarray:
        """The hash of the string of ``length`` bytes at every place."""
        found = self.sums[length:] - self.sums[:-length]
        return mixed(found * self.inverse[:len(found)])


class Stretches:
    """Stretches of string starts that choose the same suffix, in a block of texts.

    ``doc`` is the row in the batch; strings that start from ``first`` to ``last`` (within the text) choose the
    suffix with hash ``head``; ``whole`` is a hash of all that they cover.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, doc: np.ndarray, offset: np.ndarray):
        hashes = Hashes(data)
        heads = hashes.each(HEAD)
        chosen = (smallest((heads & np.uint64(~PLACE & (1 << 64) - 1)) | np.arange(len(heads), dtype=np.uint64), WIDTH)
                  & np.uint64(PLACE)).astype(np.int64)
        new = np.ones(len(chosen), bool)
        new[1:] = chosen[1:] != chosen[:-1]
        new[ends[:-1]] = new[ends[:-1] - LENGTH + 1] = True  # where a text starts, and where its last string has started
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(chosen)) - 1
        piece = np.searchsorted(ends, begin, side="right")
        inside = begin + LENGTH <= ends[piece]
        begin, end, piece = begin[inside], end[inside], piece[inside]
        chosen, lengths = chosen[begin], end - begin + LENGTH
        self.head = heads[chosen]
        self.whole = mixed(hashes.at(begin, lengths) + (chosen - begin).astype(np.uint64) * np.uint64(977)
                           + lengths.astype(np.uint64))
        shift = (offset - np.append(0, ends[:-1]))[piece]
        self.doc, self.first, self.last = doc[piece], begin + shift, end + shift


def stretches(texts: pa.Array) -> Iterator[Stretches]:
    """Stretches of all texts, about a megabyte at a time; longer texts are cut, with an overlap."""
    pieces, size = [], 0
    for doc, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        for at in range(0, len(data) - LENGTH + 1, BLOCK // 2):
            pieces.append((data[at:at + BLOCK // 2 + LENGTH - 1], doc, at))
            size += len(pieces[-1][0])
            if size >= BLOCK // 2 - LENGTH:
                yield Stretches(*joined(pieces))
                pieces, size = [], 0
    if pieces:
        yield Stretches(*joined(pieces))


def joined(pieces: list) -> tuple[np.ndarray, ...]:
    data, doc, at = zip(*pieces)
    return np.concatenate(data), np.cumsum([len(d) for d in data]), np.array(doc), np.array(at)


def suffix_heads(docs: DataFrame) -> DataFrame:
    """The suffix array of ``docs``: ``head`` and how often it occurs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in stretches(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(s.head.view(np.int64))], names=["head"])

    return docs.select("text").mapInArrow(scan, "head long").groupBy("head").agg(F.count("*").alias("n"))


def repeated_heads(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``head`` of the suffixes that occur more than once, from a batch of ids at a time."""
    ends = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = ends[0] or 0, ends[1] or 0
    cuts = [low + (high - low + 1) * i // batches for i in range(batches + 1)]
    levels, found = [], []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (n, one), (_, two) = levels.pop(), levels.pop()
            levels.append((2 * n, stored(one.union(two).distinct(), "suffix_level")))
        ids = (F.col("doc_id") >= a) & (F.col("doc_id") < b)
        batch = stored(suffix_heads(docs.where(ids | F.col("doc_id").isNull() if i == 0 else ids)), "suffix_array")
        found.append(batch.where("n > 1").select("head"))
        found += [batch.select("head").join(level, "head", "left_semi") for _, level in levels]
        levels.append((1, batch.select("head")))
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return stored(together.distinct(), "repeated_suffixes")


def scanned(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Stretches whose suffix may be repeated, by a filter of fixed size: ``whole, doc_id, row, first, last, head``."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in stretches(batch.column(0)):
                hit = np.flatnonzero(passes(shared.value, s.head))
                doc = pa.array(s.doc[hit])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.whole[hit].view(np.int64)), batch.column(1).take(doc), batch.column(2).take(doc),
                     pa.array(s.first[hit]), pa.array(s.last[hit]), pa.array(s.head[hit].view(np.int64))],
                    names=["whole", "doc_id", "row", "first", "last", "head"])

    return docs.select("text", "doc_id", "row").mapInArrow(
        scan, "whole long, doc_id long, row long, first long, last long, head long")


def repeated_strings(docs: DataFrame, first: DataFrame) -> DataFrame:
    """``row, start, stop`` of the strings in ``first`` stretches that also lie in an earlier one.

    Equal strings choose equal suffixes, so only stretches that share one are compared. The strings of a suffix with
    very many different texts are dealt by their hash over several tasks, each of which gets all the texts.
    """
    kinds = first.groupBy("head").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("salts"), F.count("*").alias("kinds"))
    sharing = first.join(kinds.where("kinds > 1").select("head", "salts"), "head")
    texts = docs.select("row", "text").join(sharing, "row").select(
        "head", "salts", "doc_id", "row", "first",
        F.expr(f"substring(text, cast(first as int) + 1, cast(last - first as int) + {LENGTH})").alias("text"))
    dealt = texts.select("*", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    together = dealt.repartition("head", "salt").sortWithinPartitions("head", "salt", "doc_id", "row", "first")
    return together.select("head", "salt", "salts", "row", "first", "text").mapInArrow(
        seen_before, "row long, start long, stop long")


def seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that an earlier text of the same suffix holds; texts come in order of suffix and place."""
    size = BLOCK // (LENGTH + WIDTH)
    seen, group = np.empty(0, np.uint64), None
    for batch in batches:
        for part in (batch.slice(at, size) for at in range(0, batch.num_rows, size)):
            head, salt, salts, row, first = (c.to_numpy() for c in part.columns[:5])
            texts = [np.frombuffer(t.as_buffer(), np.uint8) for t in part.column(5)]
            lengths = np.array([len(t) for t in texts])
            n = lengths - LENGTH + 1
            text = np.repeat(np.arange(len(n)), n)
            shift = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
            strings = Hashes(np.concatenate(texts)).at((np.cumsum(lengths) - lengths)[text] + shift, LENGTH)
            mine = strings % salts[text].astype(np.uint64) == salt[text].astype(np.uint64)
            text, shift, strings = text[mine], shift[mine], strings[mine]
            again = np.ones(len(strings), bool)
            again[np.unique(strings, return_index=True)[1]] = False
            again |= np.isin(strings, seen)
            last = (head[-1], salt[-1])
            known = strings[((head == last[0]) & (salt == last[1]))[text]]
            seen, group = np.unique(np.concatenate([seen, known]) if group == last else known), last
            text, start = text[again], first[text[again]] + shift[again]
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
            stop = start[np.append(new[1:], len(start)) - 1] + LENGTH if len(new) else start
            yield pa.RecordBatch.from_arrays([pa.array(row[text[new]]), pa.array(start[new]), pa.array(stop)],
                                             names=["row", "start", "stop"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes each byte that lies in a string of 100 bytes which also starts earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means in a document with a smaller
    ``doc_id``, or further ahead in the same one; NULL ids come first, and rows that share an id follow their order
    in the table. Strings never cross documents and are judged on the input. Returns a row per row of ``docs``:
    ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes). NULL texts count as empty.
    """
    # Row numbers are written with the texts: computed anew, they would change with how Spark splits the files.
    with packed(docs.sparkSession):
        docs = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                  F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                                  F.monotonically_increasing_id().alias("row")), "numbered_documents")
    bits = fingerprint_filter(repeated_heads(docs).select(F.array("head").alias("prints")))
    place = F.min(F.struct("doc_id", "row", "first", "last", "head")).alias("place")
    with packed(docs.sparkSession):
        first = stored(scanned(docs, bits).groupBy("whole").agg(place).select("place.*"), "first_stretches")
    strings = stored(repeated_strings(docs, first), "repeated_strings")
    # Per text: where its first stretches start (without a stop), and the strings in them that go all the same.
    marks = first.select("row", F.col("first").alias("start"), F.lit(None).cast("long").alias("stop")).union(strings)
    marks = marks.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("marks"))
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            doc, start, stop = removed(texts, batch.column(2), shared.value)
            n_spans = np.bincount(doc, minlength=len(texts))
            n_removed = np.bincount(doc, stop - start, len(texts)).astype(np.int64)
            n_bytes, kept, at = [], [], 0
            for text, n in zip(texts, n_spans.tolist()):
                data = text.as_py()
                n_bytes.append(len(data))
                if n:
                    edges = [0, *np.stack([start[at:at + n], stop[at:at + n]], 1).ravel().tolist(), len(data)]
                    data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    at += n
                kept.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed), pa.array(n_spans), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(marks, "row", "left").select("doc_id", "text", "marks").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removed(texts: pa.Array, marks: pa.Array, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and stop of all that goes, in order: later stretches and repeated strings, joined where they touch."""
    found = [(s.doc[hit], s.first[hit], s.last[hit] + LENGTH) for s in stretches(texts) for hit in [passes(bits, s.head)]]
    doc, start, stop = (np.concatenate(c) for c in zip(*found, (np.empty(0, np.int64),) * 3))
    of, spans = marks.value_parent_indices().to_numpy(), marks.flatten()
    at, string = of << 32 | spans.field("start").to_numpy(), spans.field("stop").is_valid().to_numpy(zero_copy_only=False)
    start, stop = doc << 32 | start, doc << 32 | stop
    later = ~np.isin(start, at[~string])
    start = np.concatenate([start[later], at[string]])
    stop = np.concatenate([stop[later], of[string] << 32 | spans.field("stop").drop_null().to_numpy()])
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] > stop[:-1]) | (start[1:] >> 32 != stop[:-1] >> 32)
    start, stop = start[new], stop[np.append(np.flatnonzero(new)[1:], len(stop)) - 1] if len(stop) else stop
    return start >> 32, start & 0xFFFFFFFF, stop & 0xFFFFFFFF


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages removed from all documents: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
