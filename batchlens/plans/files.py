"""Jobs over a file-system listing (``file_listing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.files import suffix_report, underfilled_blocks
from batchlens.plans.common import read_table


def block_fill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``underfilled, blocks, ratio`` over the listed files."""
    return underfilled_blocks(read_table(spark, data_dir, "file_listing"))


def suffix_file_report(spark: SparkSession, data_dir: str, suffix: str = "sh") -> DataFrame:
    """``path, matches`` for files whose path ends with the raw suffix ``sh``."""
    return suffix_report(read_table(spark, data_dir, "file_listing"), suffix)
