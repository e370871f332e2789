"""File listings as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.trees import list_tree


def file_inventory(spark: SparkSession, root: str, block_size: int) -> DataFrame:
    """``path, length, block_size, is_dir, modified`` for every file below ``root``, empty and hidden ones too.

    File bodies are never read; see :func:`list_tree`.
    """
    return list_tree(spark, root).select(
        F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("path"),
        F.col("length"),
        F.lit(block_size).cast("bigint").alias("block_size"),
        F.lit(False).alias("is_dir"),
        F.col("modified"),
    )
