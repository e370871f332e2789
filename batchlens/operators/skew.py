"""Skew handling and co-location: salted two-stage counts, key partitioning, bucketed joins.

A key may own a third of all rows. Counting is safe anyway, because partial aggregation collapses the
key inside every map task; salting additionally spreads the key's final aggregation over ``salts``
reducers. Salts are hashed from a row identity rather than drawn at random, so a retried task assigns
the same salts and the two stages always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.workspace import shared_root, unique_name


def salt_of(salt_from: Sequence[str], salts: int):
    """A repeatable salt in ``0 .. salts-1`` hashed from the given row-identity columns."""
    return F.pmod(F.xxhash64(*salt_from), F.lit(salts)).cast("int")


def salted_partial_counts(df: DataFrame, keys: Sequence[str], salts: int = 3,
                          salt_from: Sequence[str] | None = None) -> DataFrame:
    """Stage one: ``keys, salt, n`` - counts per key and salt."""
    ident = list(salt_from) if salt_from else list(df.columns)
    return (df.withColumn("salt", salt_of(ident, salts)).groupBy(*keys, "salt")
            .agg(F.count(F.lit(1)).alias("n")))


def sum_partials(partials: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Stage two: ``keys, n`` - the partial counts summed per key (64-bit)."""
    return partials.groupBy(*keys).agg(F.sum(n).cast("bigint").alias(n))


def salted_count(df: DataFrame, keys: Sequence[str], salts: int = 3,
                 salt_from: Sequence[str] | None = None) -> DataFrame:
    """``keys, n``: rows per key in two stages with salts; equals a plain count."""
    return sum_partials(salted_partial_counts(df, keys, salts, salt_from), keys)


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partitions into ``n`` partitions so equal keys share one (a hot key's partition is large)."""
    return df.repartition(n, *keys)


def save_bucketed(df: DataFrame, keys: Sequence[str], buckets: int, location: str, prefix: str) -> str:
    """Stores ``df`` as an external table bucketed and sorted by ``keys``; returns the table name.

    Rows are shuffled by bucket first, so each bucket is one file instead of one file per writing task.
    """
    name = unique_name(prefix)
    (df.repartition(buckets, *keys).write.format("parquet").option("path", location).bucketBy(buckets, *keys).sortBy(*keys)
     .saveAsTable(name))
    return name


def hot_keys(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``_hot, _salts``: keys owning more than one ``parts``-th of all rows, and how many such shares each fills.

    Fewer than ``parts`` keys can own that much, which bounds the table whatever the size of ``df``.
    """
    counts = df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    shares = F.ceil(F.col("_n") * parts / counts.agg(F.sum("_n")).scalar()).cast("int")
    return counts.select("_hot", shares.alias("_salts")).where("_salts > 1")


def copartitioned_join(spark: SparkSession, left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       buckets: int, location: str, how: str = "inner",
                       spread_by: Sequence[str] = ()) -> DataFrame:
    """Equi-join of two inputs stored bucketed on the join key, so the join moves no data.

    Both sides are written once as bucketed, sorted tables under ``location``; the join then reads
    matching buckets side by side as a sort-merge join with no exchange on either side (a broadcast
    would add an exchange, so the merge strategy is requested).

    A bucket cannot be split at run time, so a key owning a large share of ``left`` would make one
    task do that share. With ``spread_by`` (columns that tell ``left`` rows apart) a key that would fill
    several buckets is dealt over as many salts, and its ``right`` rows are stored once per salt; both
    tables are bucketed on (key, salt) and joined on both, which returns exactly the same pairs
    (``how`` must then be ``inner``). Other keys are stored once.
    """
    if not spread_by:
        lname = save_bucketed(left, [left_key], buckets, f"{location}/left", "bucketed_left")
        rname = save_bucketed(right, [right_key], buckets, f"{location}/right", "bucketed_right")
        lt, rt = spark.table(lname), spark.table(rname)
        return lt.join(rt.hint("merge"), lt[left_key] == rt[right_key], how)
    if how != "inner":
        raise ValueError("salted bucketed joins are inner joins")
    shared_root(spark)
    hot = F.broadcast(hot_keys(left, left_key, buckets).checkpoint(eager=True))
    salts = F.coalesce("_salts", F.lit(1))
    salted_left = (left.where(F.col(left_key).isNotNull()).join(hot, F.col(left_key) == F.col("_hot"), "left")
                   .select(*left.columns, F.pmod(F.xxhash64(*spread_by), salts).cast("int").alias("_salt")))
    copies = (right.join(hot, F.col(right_key) == F.col("_hot"), "left")
              .select(*right.columns, F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")))
    lname = save_bucketed(salted_left, [left_key, "_salt"], buckets, f"{location}/left", "bucketed_left")
    rname = save_bucketed(copies, [right_key, "_salt"], buckets, f"{location}/right", "bucketed_right")
    lt, rt = spark.table(lname), spark.table(rname)
    joined = lt.join(rt.hint("merge"), (lt[left_key] == rt[right_key]) & (lt["_salt"] == rt["_salt"]), "inner")
    return joined.drop(lt["_salt"]).drop(rt["_salt"])
