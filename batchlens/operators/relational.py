"""Projections, filters, joins and the general-purpose aggregates.

These stay thin on purpose: each is one or two DataFrame calls whose value is a name and a fixed
behaviour (NULL handling, integer semantics, ordering) that the jobs share.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Column subset, aliases and computed columns (``select``)."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, *predicates: str | Column) -> DataFrame:
    """Rows passing every predicate; chained filters fuse into one conjunction in the plan."""
    for p in predicates:
        df = df.where(p)
    return df


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many equi-join; Spark picks broadcast (small side, size known) or sort-merge."""
    return left.join(right, on, "inner")


def count_distinct_where(df: DataFrame, col: str, where: Mapping[str, Column]) -> DataFrame:
    """One row: for every named predicate, the number of distinct ``col`` values on matching rows.

    Computed as per-value flags first (one shuffle on ``col`` with partial aggregation) and a global
    sum second, rather than one distinct aggregate per predicate.
    """
    flags = df.groupBy(col).agg(*[F.max(F.when(p, 1).otherwise(0)).alias(name) for name, p in where.items()])
    return flags.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in where])


def mean_where(df: DataFrame, col: str, where: Column | None = None) -> Column:
    """Mean of ``col`` over rows matching ``where`` (NULLs ignored) as an aggregate expression."""
    return F.avg(F.when(where, F.col(col)) if where is not None else F.col(col))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, out: str = "mean") -> DataFrame:
    """Mean of ``col`` per key as a double."""
    return df.groupBy(*keys).agg(F.avg(col).alias(out))


def truncated_mean(col: str, divisor: int | None = None) -> Column:
    """Integer mean: sum divided by the non-NULL count (or a fixed ``divisor``), truncated toward zero."""
    if divisor is not None:
        return F.expr(f"sum(`{col}`) div {int(divisor)}").cast("int")
    return F.when(F.count(col) > 0, F.expr(f"sum(`{col}`) div count(`{col}`)")).cast("int")


def group_mean_truncated(df: DataFrame, keys: Sequence[str], col: str, divisor: int | None = None,
                         out: str = "mean") -> DataFrame:
    """Integer mean per key, by the row count or a fixed divisor, truncated toward zero."""
    return df.groupBy(*keys).agg(truncated_mean(col, divisor).alias(out))


def mean_of_totals(df: DataFrame, entity: str, col: str, keys: Sequence[str] = (),
                   out: str = "mean_total") -> DataFrame:
    """Sum per entity (within ``keys``), then the mean of those sums per ``keys``."""
    totals = df.groupBy(*keys, entity).agg(F.sum(col).alias("_total"))
    return totals.groupBy(*keys).agg(F.avg("_total").alias(out))


def extremes(df: DataFrame, keys: Sequence[str], col: str, as_text: bool = False) -> DataFrame:
    """Minimum and maximum of ``col`` per key; ``as_text`` compares decimal text ('99' above '100')."""
    c = F.col(col).cast("string") if as_text else F.col(col)
    suffix = "_text" if as_text else ""
    return df.groupBy(*keys).agg(F.min(c).alias(f"min{suffix}"), F.max(c).alias(f"max{suffix}"))


def extremes_as_text(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Minimum and maximum of ``col`` per key compared as decimal text, so '99' is above '100'."""
    return extremes(df, keys, col, as_text=True)


def count_groups_having(df: DataFrame, key: str, col: str, threshold: float, where: Column | None = None) -> DataFrame:
    """One row, ``n``: the number of keys whose sum of ``col`` is strictly above ``threshold``."""
    rows = df.where(where) if where is not None else df
    totals = rows.groupBy(key).agg(F.sum(col).alias("_total"))
    return totals.agg(F.count_if(F.col("_total") > threshold).cast("bigint").alias("n"))


def reduce_by_key(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """One or several aggregates per key."""
    return df.groupBy(*keys).agg(*aggs)


def group_values(df: DataFrame, keys: Sequence[str], col: str, distinct: bool = True, out: str = "values") -> DataFrame:
    """Each key's values as a sorted array (deduplicated with ``distinct``).

    With ``distinct`` repeated values are removed first, in many tasks for a hot key too, so the task that
    builds a key's array receives each value once. The array itself is the result.
    """
    values = df.select(*keys, col).distinct() if distinct else df
    return values.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(out))


def key_stats(df: DataFrame, key: str, col: str) -> DataFrame:
    """``key, total, mean``: sum (bigint) and mean (double) of ``col`` per key."""
    return df.groupBy(key).agg(F.sum(col).cast("bigint").alias("total"), F.avg(col).alias("mean"))


def with_group_stats(df: DataFrame, key: str, col: str, method: str = "join") -> DataFrame:
    """Every row of ``df`` with its key's ``total`` and ``mean`` of ``col`` attached.

    ``method="join"`` (the default) aggregates then joins back: the aggregate shrinks each key to one
    row before the shuffle, and a key owning a large share of the rows is split across tasks by
    adaptive skew-join handling. ``method="window"`` uses ``sum``/``avg`` over
    ``Window.partitionBy(key)`` with no ordering, which is one shuffle but puts each key's rows in one
    task; use it only where keys are bounded.
    """
    if method == "window":
        w = Window.partitionBy(key)
        return df.withColumn("total", F.sum(col).over(w).cast("bigint")).withColumn("mean", F.avg(col).over(w))
    stats = key_stats(df, key, col)
    return df.join(stats, on=key, how="left").select(*df.columns, "total", "mean")


def join_group_stats(detail: DataFrame, stats: DataFrame, key: str, having: Column | None = None) -> DataFrame:
    """Detail rows joined to per-key statistics that pass ``having`` (filter before the join)."""
    kept = stats.where(having) if having is not None else stats
    return detail.join(kept, on=key, how="inner")
