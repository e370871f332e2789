"""Row positions, batches, partition tags, samples and list mapping.

DataFrames are unordered and a global ``row_number()`` would funnel every row through one task, so
positions are computed the distributed way: range-partition on the (unique) order, materialise that
layout once with a reliable checkpoint, count rows per partition (a table of at most one row per
partition), turn the counts into offsets and add each row's place within its partition. For
positions within groups, the per-(partition, group) pieces play the role of the partition counts, so a
group spread over many partitions is numbered without ever being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import col_of
from batchlens.workspace import shared_root

_LOCAL_BITS = (1 << 33) - 1


def _ranged(df: DataFrame, keys: Sequence[str | Column], partitions: int | None) -> DataFrame:
    shared_root(df.sparkSession)
    # Without an explicit count, adaptive execution sizes the range partitions from the data
    # (coalescing only neighbouring ranges, so the order survives).
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    laid = ranged.sortWithinPartitions(*keys)
    tagged = laid.withColumn("_rid", F.monotonically_increasing_id())
    # The checkpoint fixes partition boundaries and row ids, so every later read sees the same layout.
    fixed = tagged.checkpoint(eager=True)
    return fixed.select("*", F.shiftright("_rid", 33).alias("_pid"),
                        F.col("_rid").bitwiseAND(F.lit(_LOCAL_BITS)).alias("_loc")).drop("_rid")


def with_index(df: DataFrame, order_by: Sequence[str | Column], idx: str = "idx", *,
               group_by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """``df`` plus ``idx``, the gap-free 0-based position in ``order_by`` (within ``group_by`` groups).

    ``order_by`` must make the order total (end with a unique column) for positions to be repeatable.
    """
    keys = [*group_by, *order_by]
    t = _ranged(df, keys, partitions)
    if not group_by:
        # One count per partition: the unpartitioned window and the broadcast below both see at most
        # as many rows as there are partitions, whatever the data size.
        counts = t.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
        joined = t.join(F.broadcast(offsets), "_pid")
        return joined.withColumn(idx, (F.col("_loc") + F.col("_base")).cast("bigint")).drop("_pid", "_loc", "_base")
    pieces = t.groupBy("_pid", *group_by).agg(F.min("_loc").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_pid", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)],
                            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")).alias("_shift"))
    cond = [t["_pid"] == offsets["_pid"]] + [t[g].eqNullSafe(offsets[f"_g{i}"]) for i, g in enumerate(group_by)]
    joined = t.join(offsets, cond).drop(offsets["_pid"])
    return (joined.withColumn(idx, (F.col("_loc") + F.col("_shift")).cast("bigint"))
            .drop("_pid", "_loc", "_shift", *[f"_g{i}" for i in range(len(group_by))]))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str | Column], right_order: Sequence[str | Column],
             idx: str = "idx") -> DataFrame:
    """Pairs the i-th row of ``left`` with the i-th row of ``right``; unequal lengths fail the job.

    Column names of the two sides must not clash (rename first).
    """
    li = with_index(left, left_order, "_li")
    ri = with_index(right, right_order, "_ri")
    if li.count() != ri.count():
        raise ValueError("zip_rows: inputs differ in length")
    pairs = li.join(ri, li["_li"] == ri["_ri"])
    return pairs.select(F.col("_li").alias(idx), *[c for c in left.columns], *[c for c in right.columns])


def line_batches(df: DataFrame, group: str, order: str, n: int = 3, batch: str = "batch_no") -> DataFrame:
    """Every line with ``batch``, the work unit of ``n`` consecutive lines within its group (file)."""
    indexed = with_index(df, [order], "_k", group_by=[group])
    return indexed.withColumn(batch, F.floor(F.col("_k") / n).cast("bigint")).drop("_k")


def with_partition_id(df: DataFrame, col: str = "partition_id") -> DataFrame:
    """Tags each row with the partition that holds it."""
    return df.withColumn(col, F.spark_partition_id())


def partition_arrays(df: DataFrame, col: str, order_by: Sequence[str] = ()) -> DataFrame:
    """``partition_id, values``: the values of each non-empty partition as one array (like ``glom``).

    Meant for inspecting layouts; a partition's values must fit in one row.
    """
    tagged = with_partition_id(df, "partition_id")
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)] or [F.monotonically_increasing_id().alias("_o")]
    items = F.struct(*keys, F.col(col).alias("_value"))
    return (tagged.select("partition_id", items.alias("_v")).groupBy("partition_id")
            .agg(F.sort_array(F.collect_list("_v")).alias("_vs"))
            .select("partition_id", F.col("_vs._value").alias("values")))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key`` each row is kept when a 53-bit hash of (seed, key) falls below ``fraction``, so the
    choice depends only on the row and the seed and survives reruns, retries and repartitioning.
    Without it Spark's own sampler is used, which depends on the partitioning.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.where(u < fraction)


def map_elements(df: DataFrame, col: str, fn: Callable[[Column], Column], out: str | None = None) -> DataFrame:
    """Applies ``fn`` to every element of the array ``col``, keeping order, length and NULLs."""
    return df.withColumn(out or col, F.transform(col_of(col), fn))


def flat_map(df: DataFrame, col: str, fn: Callable[[Column], Column], keep: Sequence[str] = (),
             pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per element of ``col``: ``keep`` columns, its 0-based ``pos`` and ``fn(element)``.

    NULL and empty arrays give no rows.
    """
    staged = df.select(*keep, F.posexplode(col).alias("_p", "_e"))
    return staged.select(*keep, F.col("_p").cast("int").alias(pos), fn(F.col("_e")).alias(value))
