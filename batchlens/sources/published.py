"""Outputs that a rerun replaces.

Every run writes into a folder of its own, and a view of a fixed name shows the latest one. Readers of the view see a
whole result at any time, also while a new run is writing, and a failed run changes nothing. Older folders stay where
they are; removing them is up to their owner.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def show_latest(spark: SparkSession, name: str, out: str, fmt: str = "parquet") -> None:
    """Makes the view ``name`` show the files below ``out``, in place of what it showed before."""
    quoted = out.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{quoted}`")
