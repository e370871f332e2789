"""Near copies among documents, found through HyperMinHash sketches.

A document's set is its distinct 5-word shingles. Its sketch has 256 buckets; each holds, for the smallest hash
that fell into it, the count of leading zeros and the next 10 bits: 16 bits instead of 64. Sketches are cut into
51 bands of 5 registers. Documents that agree in a band are candidates: at a similarity of 0.75, two documents
agree in none with a probability of one in a million. An estimate from the registers, corrected for registers
that agree by chance, drops hopeless pairs, and the full sets decide on the rest.

Documents with equal sets are one node from the start. Within a band's group, every node is first compared with
one of them only, which links a group of any size with as many comparisons as it has nodes. Nodes that are still
apart from most of their group are then compared with the rest of it, so no link is lost. Bounds that hold for every
link leave few of these pairs: a node can only be linked through shingles that other components have as well; two
nodes share no more inside and outside the shingles of a third one than the lesser of both has there; and they differ
in at least as many shingles as there are cells of a small table that an odd number of shingles of only one falls into.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.components import components
from batchlens.llm.storage import stored
from batchlens.llm.words import BASE, UNSPACED, gram_hashes, mixed, word_hashes
from batchlens.sources.text import read_table

WORDS = 5
BUCKETS = 256
MANTISSA = 10
ROWS = 5
BANDS = BUCKETS // ROWS
PARITIES = 32  # numbers of 64 bits, a bit per cell; they tell apart near copies of up to about 2000 words
# Chance of two unequal minima to agree in a register: both counts of zeros agree (1/3), and so do the next bits.
BY_CHANCE = 1 / 3 / (1 << MANTISSA)
_order = np.random.default_rng(5).random((BUCKETS, BUCKETS))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word shingles; of a shorter text, the one of all its words."""
    words = word_hashes(text, UNSPACED)
    return np.unique(gram_hashes(words, min(WORDS, len(words)))) if len(words) else words


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of hashes; 0 where no hash fell into a bucket."""
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = shingles[first] << np.uint64(8)
    zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 60).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    found = np.zeros(BUCKETS, dtype=np.uint16)
    found[bucket[first]] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA)) | mantissa
    return found


def bands(sketch: np.ndarray) -> np.ndarray:
    """A key per band. An empty bucket borrows from the full one that comes first in the bucket's own order."""
    full, empty = np.flatnonzero(sketch), np.flatnonzero(sketch == 0)
    if len(empty):
        sketch = sketch.copy()
        sketch[empty] = sketch[full[_order[np.ix_(empty, full)].argmin(axis=1)]]
    key = np.arange(BANDS, dtype=np.uint64)
    for column in sketch[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        key = key * np.uint64(BASE) + column
    return mixed(key)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, sketch`` per document; the digest names its set, NULL if it is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_buffer()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "sketch"])

    return texts_of(docs).mapInArrow(scan, "doc_id long, n_shingles long, digest binary, sketch binary")


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def band_members(nodes: DataFrame) -> DataFrame:
    """``band, node`` for each band of each sketch."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [bands(np.frombuffer(s.as_buffer(), np.uint16)) for s in batch.column(1)]
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["band", "node"])

    return nodes.select("node", "sketch").mapInArrow(split, "band long, node long")


def likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sketches allow the similarity, give or take five standard errors."""
    floor = percent / 100

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, BUCKETS)
                        for i in (2, 3))
            filled = np.maximum(((one > 0) | (two > 0)).sum(axis=1), 1)
            agree = ((one == two) & (one > 0)).sum(axis=1) / filled
            similarity = (agree - BY_CHANCE) / (1 - BY_CHANCE)
            keep = similarity >= floor - 5 * np.sqrt(floor * (1 - floor) / filled)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
                pa.array(keep))

    one = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    two = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(
        judge, "a long, b long")


def shingle_sets(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, shingles`` for the nodes in ``needed``, which has their ``digest`` and a document's id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                sets = [shingle_set(text.as_buffer()) for text in batch.column(1)[part:part + 500]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["digest", "shingles"])

    wanted = needed.select(F.col("doc_id").alias("wanted")).distinct()
    texts = texts_of(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    return stored(texts.mapInArrow(scan, "digest binary, shingles array<long>")
                  .join(needed.select("digest", "node"), "digest").select("node", "shingles")
                  .dropDuplicates(["node"]), "shingle_sets")


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets have the similarity: ``100 * intersection >= percent * union``."""
    pairs = stored(likely(pairs, nodes, percent), "near_pairs")
    named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = shingle_sets(nodes.join(named, "node", "left_semi"), docs)
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b")
            .select("a", "b", (F.size("one") + F.size("two")).alias("total"),
                    F.size(F.array_intersect("one", "two")).alias("shared")))
    return both.where(F.col("shared") * 100 >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def possible_links(members: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs of one band but different components that may be linked.

    ``members`` has the ``band``, ``node`` and ``component`` of all nodes in bands that hold several components.
    """
    which = members.select("node", "component").distinct()
    sets = shingle_sets(nodes.join(which, "node", "left_semi"), docs).join(which, "node")
    each = sets.select("node", "component", F.explode("shingles").alias("shingle"))
    # Shingles of several components; only through these can a node be linked with another component.
    several = each.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("shingle")
    cell = F.shiftrightunsigned("shingle", 6).bitwiseAND(PARITIES - 1)
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    odd = F.array(*(F.bit_xor(F.when(cell == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(PARITIES)))
    common = each.join(several, "shingle").groupBy("node").agg(F.collect_list("shingle").alias("common"), odd.alias("odd"))
    left = stored(sets.select("node", F.size("shingles").alias("n")).join(common, "node")
                  .withColumn("c", F.size("common")).where(F.col("c") * 100 >= percent * F.col("n")), "open_nodes")

    # Two nodes of each band, whose shingles split those of the others in two.
    rows = members.join(left.select("node", "n", "c", "odd"), "node")
    thirds = rows.groupBy("band").agg(F.min("node").alias("third_1"), F.max("node").alias("third_2"),
                                      F.mode("component").alias("main"))
    rows = stored(rows.join(thirds, "band"), "open_members")
    asked = rows.select("node", F.col("third_1").alias("third")).union(rows.select("node", "third_2")).distinct()
    met = stored(asked.join(left.select("node", "common"), "node")
                 .join(left.select(F.col("node").alias("third"), F.col("common").alias("other")), "third")
                 .select("node", "third", F.size(F.array_intersect("common", "other")).alias("inside")), "met_thirds")
    for i in (1, 2):
        rows = rows.join(met.select("node", F.col("third").alias(f"third_{i}"), F.col("inside").alias(f"inside_{i}")),
                         ["node", f"third_{i}"])
    rows = stored(rows.select("band", "node", "component", "main", "n", "c", "odd", "inside_1", "inside_2"),
                  "bounded_members")
    x, y = rows.where("component != main").alias("x"), rows.alias("y")
    bound = F.col("x.band") == F.col("y.band")
    bound &= F.col("x.component") != F.col("y.component")
    total = F.col("x.n") + F.col("y.n")
    for i in ("inside_1", "inside_2"):
        one, two = F.col(f"x.{i}"), F.col(f"y.{i}")
        most = F.least(one, two) + F.least(F.col("x.c") - one, F.col("y.c") - two)
        bound &= most * (100 + percent) >= percent * total
    differ = total - F.col("x.c") - F.col("y.c")
    for i in range(PARITIES):
        differ += F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i]))
    bound &= differ * (100 + percent) <= (100 - percent) * total
    return x.join(y, bound).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` in their shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per row of ``docs``:
    ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (whether that
    is the row's own). NULL, empty and blank texts have an empty set and are linked with nothing. A row with a
    NULL ``doc_id`` is linked like any other but names no group; alone, its ``component_id`` is NULL and it is kept.
    """
    scanned = stored(sketches(docs), "sketches")
    nodes = stored(scanned.where("digest is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
                   .withColumn("node", F.monotonically_increasing_id()), "shingle_classes")
    members = band_members(nodes)
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(hubs.select("band", "hub"), "band"), "band_members")
    tried = stored(members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(),
                   "band_pairs")
    links = stored(confirmed(tried, nodes, docs, percent), "near_links")
    found = components(links)

    # In each group, what lies outside its main component is compared with all that it may be linked with.
    placed = stored(members.select("band", "node").join(found, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")), "placed_members")
    mixed_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("band")
    rest = possible_links(placed.join(mixed_bands, "band", "left_semi"), nodes, docs, percent).join(
        tried, ["a", "b"], "left_anti")
    links = links.union(confirmed(rest, nodes, docs, percent))
    found = components(links)

    named = nodes.select("digest", "node", "doc_id").join(found, "node", "left").select(
        "digest", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "component").select("digest", "component_id")
    own = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (scanned.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
