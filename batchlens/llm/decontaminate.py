"""Benchmark passages in training documents, found through winnowed fingerprints.

Winnowing keeps the smallest k-gram hash of every sliding window of k-grams. With k = 5 words and windows of 6
hashes, every run of 10 words keeps at least one fingerprint, and equal runs keep equal ones. So each passage of
10 words that a document shares with a benchmark item shows up as a shared fingerprint. The hits are then
extended to the whole runs of 10 words around them, which are matched exactly.

A filter of fixed size (8 MB) of the benchmark's fingerprints goes to every task, so that only likely hits are
shuffled; the join behind it decides. Items of fewer than 10 words are one shorter window each and are looked up
at every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.storage import stored
from batchlens.llm.words import ALPHANUMERIC, gram_hashes, word_hashes
from batchlens.sources.text import read_table

RUN = 10  # words of a shared run that is always found
GRAM = 5  # words of a fingerprint
FILTER_BITS = 26


def winnow(grams: np.ndarray, width: int = RUN - GRAM + 1) -> np.ndarray:
    """Positions of the smallest hash in each window of ``width`` hashes, each position once."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id, size, window, prints`` per window of an item: its hash and its fingerprints' hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = word_hashes(text.encode(), ALPHANUMERIC)
                size = min(RUN, len(words))
                if not size:
                    continue
                windows = np.unique(gram_hashes(words, size))
                grams = gram_hashes(words, GRAM)
                prints = np.unique(grams[winnow(grams)]) if size == RUN else windows
                rows = [prints.view(np.int64)] + [np.empty(0, np.int64)] * (len(windows) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(windows), pa.string()), pa.array([size] * len(windows), pa.int32()),
                     pa.array(windows.view(np.int64)), pa.array(rows, pa.list_(pa.int64()))],
                    names=["item_id", "size", "window", "prints"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(split, "item_id string, size int, window long, prints array<long>")


def fingerprint_filter(windows: DataFrame) -> np.ndarray:
    """A bit per hash value of the items' fingerprints; its size is fixed, whatever the number of items."""
    slot = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    words = (windows.select(F.explode("prints").alias("print")).select(slot.alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def likely_windows(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """``doc_id, n_words, starts, sizes, windows`` per document: the windows around fingerprints that may match."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            n_words, found = [], []
            for text in batch.column(1):
                words = word_hashes(text.as_buffer(), ALPHANUMERIC)
                n_words.append(len(words))
                starts, lengths, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
                for size in sizes:
                    if size == RUN:
                        grams = gram_hashes(words, GRAM)
                        hits = winnow(grams)
                        hits = hits[passes(bits, grams[hits])]
                        if not len(hits):
                            continue
                        at = np.unique(hits[:, None] - np.arange(RUN - GRAM + 1))
                        at = at[(at >= 0) & (at <= len(words) - RUN)]
                        hashes = gram_hashes(words, RUN)[at]
                    else:
                        hashes = gram_hashes(words, size)
                        at = np.flatnonzero(passes(bits, hashes))
                        hashes = hashes[at]
                    starts.append(at)
                    lengths.append(np.full(len(at), size))
                    windows.append(hashes)
                found.append((np.concatenate(starts), np.concatenate(lengths), np.concatenate(windows).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()),
                 *(pa.array([x[i] for x in found], pa.list_(pa.int64())) for i in range(3))],
                names=["doc_id", "n_words", "starts", "sizes", "windows"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        scan, f"doc_id {kind}, n_words long, starts array<long>, sizes array<long>, windows array<long>")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item, and in which items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored.
    Returns a row per row of ``docs``: ``doc_id, n_words, n_hit`` and ``items`` (ids as sorted strings). NULL and
    empty texts have no words and no hits. Items that repeat an id count once; those without one hit words but are not
    listed. An empty ``items`` hits nothing.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(items), "benchmark_windows")
    sizes = sorted(r.size for r in windows.select(F.col("size")).distinct().collect())  # at most RUN values
    # A row number that stays, so that rows which share a doc_id stay apart.
    scanned = stored(likely_windows(docs, fingerprint_filter(windows), sizes)
                     .withColumn("row", F.monotonically_increasing_id()), "scanned_documents")
    likely = (scanned.where(F.size("starts") > 0)
              .select("row", F.explode(F.arrays_zip("starts", "sizes", "windows")).alias("w"))
              .select("row", F.col("w.starts").alias("start"), F.col("w.sizes").cast("int").alias("size"),
                      F.col("w.windows").alias("window")))
    hits = stored(likely.join(windows.select("size", "window").distinct(), ["size", "window"]), "passage_hits")
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("row", "start", "size", (F.col("start") + F.col("size")).alias("stop"))
               .withColumn("from", F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("stop") - F.col("from"), F.lit(0))).alias("n_hit")))
    # A window is looked up once per document, however often it occurs there.
    ids = windows.where("item_id is not null").select("size", "window", "item_id").distinct()
    named = (hits.select("row", "size", "window").distinct().join(ids, ["size", "window"])
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (scanned.select("row", "doc_id", "n_words").join(covered, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document.

    Columns: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
