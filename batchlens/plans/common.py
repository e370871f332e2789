"""Helpers shared by the jobs: table access, run folders, and materialise-then-publish."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from batchlens.sources.text import read_table
from batchlens.workspace import run_dir, shared_root

__all__ = ["read_table", "run_dir", "materialise", "log"]

log = logging.getLogger("batchlens")


def materialise(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and returns the stored result.

    Used where a job both writes a result as text and returns it: the work runs once, and executor loss
    after this point recomputes nothing upstream.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def session_of(df: DataFrame) -> SparkSession:
    return df.sparkSession
