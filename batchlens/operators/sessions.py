"""Sessions: runs of events of one key without a long pause.

Time is cut into slots as long as the longest pause within a session. Events of a key in one slot are always one
session, so they collapse to one row before and after the shuffle, however many they are. Only these rows, at most one
per key and slot, are put in order to join slots that belong together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import col_of


def slot_of(second: str | Column, pause: int) -> Column:
    """The slot of a moment given in whole seconds."""
    return F.floor(col_of(second) / pause)


def join_slots(slots: DataFrame, keys: Sequence[str], pause: int, sums: Sequence[str]) -> DataFrame:
    """``keys, first, last`` (seconds) and the totals of ``sums`` for each session.

    ``slots`` has a row per key and slot: its ``first`` and ``last`` second and its own totals. A session goes on if at
    most ``pause`` seconds lie between two events.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    numbered = slots.withColumn("_starts", starts.cast("int")).withColumn(
        "_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums]).drop("_session")
