"""Top-n, per-group top-n, total and secondary sorts, first and last values.

Orderings are given as Spark sort columns (``F.desc_nulls_last("price")`` ...). Every ranking carries a
tie-breaker so results never depend on arrival order. Global top-n is planned as a per-partition
top-n plus one final merge (``TakeOrderedAndProject``); per-group top-n keeps ``row_number() <= n``,
which Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so a huge group sends at
most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column], n: int = 3, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` with a 1-based ``rank``; equal keys take separate ranks."""
    head = df.orderBy(*order_by).limit(n)
    # The window only ever sees the n rows the limit kept.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_n_distinct(df: DataFrame, score: str, pick: Sequence[str], n: int = 3, rank: str = "rank") -> DataFrame:
    """One row for each of the ``n`` highest distinct ``score`` values.

    For each value the row with the greatest ``pick`` tuple is kept (``max`` of a struct compares
    field by field). The grouping aggregates partially, so heavy ties cost one row per task.
    """
    best = (df.where(F.col(score).isNotNull()).groupBy(score)
            .agg(F.max(F.struct(*pick, *[c for c in df.columns if c not in pick and c != score])).alias("_best")))
    return top_n(best, [F.desc(score)], n, rank).select(rank, score, "_best.*")


def sort_by_key(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Total order (range-partitioned sort)."""
    return df.orderBy(*order_by)


def secondary_sort(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   partitions: int | None = None) -> DataFrame:
    """Rows clustered by ``keys`` (all rows of a key in one partition) and ordered within each."""
    clustered = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return clustered.sortWithinPartitions(*keys, *order_by)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 2,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order_by``, with their 1-based ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def position_in_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Every row with its 1-based position within its group (the group is one task's window)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(pos, F.row_number().over(w).cast("int"))


def first_last(df: DataFrame, keys: Sequence[str], col: str, order_by: Sequence[str],
               first: str = "first", last: str = "last") -> DataFrame:
    """One row per key: ``col`` of its first and last row in ascending ``order_by`` (NULLs first).

    ``min_by``/``max_by`` over a struct of the ordering columns aggregate partially, so a key of any
    size costs one partial row per task.
    """
    order = F.struct(*order_by)
    return df.groupBy(*keys).agg(F.min_by(col, order).alias(first), F.max_by(col, order).alias(last))
