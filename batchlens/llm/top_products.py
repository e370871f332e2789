"""Exact search for the vectors with the largest inner products.

Vectors are scaled to whole numbers, sorted by descending length and cut into blocks. Every block of queries meets
every block of vectors, longest first. A turn of the axes, taken from the singular vectors of the whole table, puts
most of each vector's length into its first coordinates. The product of these, plus the product of the lengths of
what is left (Cauchy-Schwarz), bounds the full product from above. Only pairs whose bound reaches a query's k-th
best score so far are multiplied in full, in exact whole numbers.

The block of the longest vectors is searched first, so that all other tasks start with a good k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.storage import stored
from batchlens.sources.text import read_table

VECTORS_AT_ONCE = 4096
QUERIES_AT_ONCE = 512
ENERGY = 0.8  # share of the squared lengths that the first coordinates hold
EXACT = float(1 << 53)  # whole numbers below this are exact in double precision
BLOCKS = "first long, top double, row binary, id binary, vector binary"


def whole_vectors(vectors: DataFrame, is_query: Column, scale: int) -> DataFrame:
    """``row, id, query, vector, length`` of the rows that take part; their numbers are stored with them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    taken = vectors.select(F.col("vec_id").cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                           F.col("embedding")).where(F.col("id").isNotNull() & finite)
    # Doubles of this size are whole already, and may leave the range of the longs that floor() returns.
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))
    rows = taken.select(F.monotonically_increasing_id().alias("row"), "id", "query", whole.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return stored(rows.withColumn("length", length), "whole_vectors")


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A row per list in ``column``; shorter lists count as ending in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(sizes) * dims:
        return values.reshape(-1, dims)
    found = np.zeros((len(sizes), dims))
    found[np.arange(dims) < sizes[:, None]] = values
    return found


def blocks(rows: DataFrame, dims: int, size: int) -> DataFrame:
    """The vectors by descending length, ``size`` to a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def packed(parts) -> pa.RecordBatch:
            row, ids, vectors, length = (np.concatenate(x) for x in zip(*parts, strict=True))
            cells = [[x.tobytes()] for x in (row, ids, vectors)]
            return pa.RecordBatch.from_arrays(
                [pa.array([int(row[0])]), pa.array([float(length.max())]), *(pa.array(c, pa.binary()) for c in cells)],
                names=["first", "top", "row", "id", "vector"])

        for batch in batches:
            parts = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), dims),
                     batch.column(3).to_numpy())
            at = 0
            while at < batch.num_rows:
                end = at + size - sum(len(x[0]) for x in waiting)
                waiting.append(tuple(x[at:end] for x in parts))
                at += len(waiting[-1][0])
                if sum(len(x[0]) for x in waiting) == size:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    sorted_rows = rows.repartitionByRange(F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row")
    return sorted_rows.select("row", "id", "vector", "length").mapInArrow(pack, BLOCKS)


def turned_axes(rows: DataFrame) -> tuple[np.ndarray, int]:
    """The right singular vectors of the whole table, largest first, and how many hold most of the lengths."""
    column = MLUtils.convertVectorColumnsFromML(rows.select(array_to_vector("vector").alias("vector")), "vector")
    values, axes = np.linalg.eigh(RowMatrix(column).computeGramianMatrix().toArray())
    held = np.cumsum(np.maximum(values[::-1], 0))
    return axes[:, ::-1], int(np.searchsorted(held, ENERGY * held[-1])) + 1


class Leaders:
    """The ``k`` best rows so far for each query of one block."""

    def __init__(self, row: bytes, vectors: bytes, floors: bytes | None, axes: np.ndarray, head: int, k: int):
        self.row, self.k, self.axes, self.head = np.frombuffer(row, np.int64), k, axes, head
        self.vectors = np.frombuffer(vectors).reshape(len(self.row), -1)
        self.first, self.rest, self.length = self.split(self.vectors)
        self.floors = np.frombuffer(floors).copy() if floors else np.full(len(self.row), -np.inf)
        self.best = tuple(np.empty(0, np.int64) for _ in range(4))  # query, id, row, score

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First turned coordinates, length of what is left, whole length."""
        first = vectors @ self.axes[:, :self.head]
        squares = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(squares - np.einsum("ij,ij->i", first, first), 0))
        return first, rest, np.sqrt(squares)

    def meet(self, row: bytes, ids: bytes, vectors: bytes, top: float) -> None:
        """Compares the queries with one block of vectors."""
        if np.all(self.length * top * (1 + 1e-9) < self.floors):
            return
        row, ids = np.frombuffer(row, np.int64), np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(vectors).reshape(len(row), -1)
        first, rest, length = self.split(vectors)
        # What rounding can take from a bound is far below this part of the lengths.
        bound = self.first @ first.T + np.outer(self.rest, rest) + 1e-9 * np.outer(self.length, length)
        near = (bound >= self.floors[:, None]) & (self.row[:, None] != row)
        if self.length.max(initial=0) * length.max(initial=0) >= EXACT:
            query, other = np.nonzero(near)
            score = np.array([sum(int(a) * int(b) for a, b in zip(self.vectors[i], vectors[j], strict=True))
                              for i, j in zip(query, other, strict=True)], dtype=np.int64)
        elif np.count_nonzero(near) * 8 > near.size:
            full = np.where(near, self.vectors @ vectors.T, -np.inf)
            if full.shape[1] > self.k:
                self.floors = np.maximum(self.floors, np.partition(full, -self.k, axis=1)[:, -self.k])
            query, other = np.nonzero(near & (full >= self.floors[:, None]))
            score = full[query, other].astype(np.int64)
        else:
            query, other = np.nonzero(near)
            score = np.concatenate([np.empty(0), *(
                np.einsum("ij,ij->i", self.vectors[query[a:a + 65536]], vectors[other[a:a + 65536]])
                for a in range(0, len(query), 65536))]).astype(np.int64)
        self.keep(query, ids[other], row[other], score)

    def keep(self, *found: np.ndarray) -> None:
        query, ids, row, score = (np.concatenate(x) for x in zip(self.best, found, strict=True))
        order = np.lexsort((row, ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.k]
        self.best = tuple(x[order] for x in (np.concatenate([self.best[0], found[0]]), ids, row, score))
        last = query[place == self.k - 1]
        self.floors[last] = np.maximum(self.floors[last], self.best[3][np.searchsorted(self.best[0], last, "right") - 1])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` other rows with the largest inner products, for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored. Each component
    ``x`` counts as the whole number ``floor(scale * x)``. Returns ``query_id, rank`` (from 1)``, vec_id, score``;
    ties go to the smaller ``vec_id``, and a query has fewer rows if there are fewer others. Rows without an id,
    without a vector or with a component that is NULL or not finite take no part. Shorter vectors count as ending
    in zeros. Rows that share a ``vec_id`` are queries and results one by one. A score beyond 64 bits fails the job.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, is_query, scale)
    dims = rows.agg(F.max(F.size("vector"))).first()[0]
    if not dims:  # no rows, or none with a component: every product is 0
        rows, dims = rows.withColumn("vector", F.array(F.lit(0.0))), 1
        axes, head = np.ones((1, 1)), 1
    else:
        padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector")))
        axes, head = turned_axes(rows.select(padded.alias("vector")))
    shared = spark.sparkContext.broadcast((axes, head))  # as many values as a vector has, squared

    lists = stored(blocks(rows, dims, VECTORS_AT_ONCE), "vector_blocks")
    numbered = lists.select("first", (F.row_number().over(Window.orderBy(F.desc("top"), "first")) - 1).alias("no"))
    n = lists.count()
    # Each run of blocks is met by one task per block of queries; short and long vectors are in every run.
    runs = max(1, min(n, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    lists = lists.join(numbered, "first").withColumn("run", F.col("no") % runs)
    queries = stored(blocks(rows.where("query"), dims, QUERIES_AT_ONCE), "query_blocks").select(
        F.col("first").alias("block"), F.col("row").alias("query_row"), F.col("id").alias("query_id"),
        F.col("vector").alias("query_vector"))

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q in batch.to_pylist():
                found = Leaders(q["query_row"], q["query_vector"], None, *shared.value, k)
                found.meet(q["row"], q["id"], q["vector"], q["top"])
                yield pa.RecordBatch.from_arrays([pa.array([q["block"]]), pa.array([found.floors.tobytes()], pa.binary())],
                                                 names=["block", "floors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = ids = found = None

        def results() -> pa.RecordBatch:
            query, vec_id, row, score = found.best
            return pa.RecordBatch.from_arrays([*map(pa.array, (found.row[query], ids[query], vec_id, row, score))],
                                              names=["query_row", "query_id", "vec_id", "row", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                q = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if now != (q["block"], q["run"]):
                    if found is not None:
                        yield results()
                    now, ids = (q["block"], q["run"]), np.frombuffer(q["query_id"], np.int64)
                    found = Leaders(q["query_row"], q["query_vector"], q["floors"], *shared.value, k)
                found.meet(q["row"], q["id"], q["vector"], q["top"])
        if found is not None:
            yield results()

    longest = lists.where("no = 0").select("no", "row", "id", "vector", "top")
    floors = stored(queries.withColumn("no", F.explode(F.array(F.lit(0)))).join(longest, "no").mapInArrow(
        seed, "block long, floors binary"), "query_floors")
    spread = queries.join(floors, "block").withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    met = spread.join(lists.select("run", "row", "id", "vector", "top"), "run").mapInArrow(
        search, "query_row long, query_id long, vec_id long, row long, score long")
    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row"))
    return met.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector: ``query_id, rank, vec_id, score``."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
