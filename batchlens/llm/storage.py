"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from batchlens.workspace import run_dir


# Lets Spark remove the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CODEC = "spark.sql.parquet.compression.codec"


@contextmanager
def packed(spark: SparkSession) -> Iterator[None]:
    """Tables stored meanwhile are compressed with zstd: for large ones that stay until a job's end."""
    before = spark.conf.get(CODEC)
    spark.conf.set(CODEC, "zstd")
    try:
        yield
    finally:
        spark.conf.set(CODEC, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and written as Parquet; a lost executor then costs none of the work before it.

    What was shuffled for it goes as soon as it is written, since nothing reads it any more.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        # Small row groups, since every running task holds one in memory.
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
