"""Statistics over a file listing (``path, length, block_size, is_dir`` ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _files(listing: DataFrame) -> DataFrame:
    return listing.where(~F.col("is_dir")) if "is_dir" in listing.columns else listing


def underfilled_blocks(listing: DataFrame) -> DataFrame:
    """One row: ``underfilled, blocks, ratio``.

    A file of length L in blocks of B uses ceil(L / B) blocks (an empty file none); its last block is
    underfilled when L mod B > 0. ``ratio`` is NULL when there are no blocks.
    """
    files = _files(listing)
    length, size = F.col("length"), F.col("block_size")
    blocks = F.expr("(length + block_size - 1) div block_size")
    stats = files.agg(F.count_if(length % size > 0).cast("bigint").alias("underfilled"),
                      F.coalesce(F.sum(blocks), F.lit(0)).cast("bigint").alias("blocks"))
    return stats.withColumn("ratio", F.when(F.col("blocks") > 0, F.col("underfilled") / F.col("blocks")))


def suffix_report(listing: DataFrame, suffix: str) -> DataFrame:
    """``path, matches``: files whose path ends with the raw ``suffix`` (no dot implied) and their count.

    The count is a scalar subquery computed once and attached to every row; nothing is deleted.
    """
    matched = _files(listing).where(F.col("path").endswith(suffix)).select("path")
    total = matched.agg(F.count(F.lit(1)).alias("n")).scalar()
    return matched.withColumn("matches", total.cast("bigint"))
