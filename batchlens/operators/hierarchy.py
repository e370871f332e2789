"""Places in a hierarchy given as (member, parent) rows, by pointer doubling.

After k passes every member knows its ancestor 2**k levels up and how many members lie fewer than 2**k levels below it.
A chain of any length thus takes logarithmically many passes, each one join and one aggregation over all members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.workspace import shared_root


def _doubled(edges: DataFrame) -> DataFrame:
    """``id, up, level, top, own`` per member: ``own`` counts it and all below.

    ``up`` is NULL where the top was reached, as ``level`` levels above. Elsewhere the chain never ends; ``up`` then lies
    on a circle, and ``own`` means nothing for members of circles.
    """
    now = edges.select("id", F.col("parent").alias("up"), F.col("parent").isNotNull().cast("int").alias("level"),
                       F.coalesce("parent", "id").alias("top"), F.lit(1).cast("bigint").alias("own"))
    now = now.checkpoint(eager=True)
    members, reach = now.count(), 1
    while reach <= 2 * members and not now.where("up is not null").isEmpty():
        above = now.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"),
                           F.col("top").alias("next_top"))
        below = now.where("up is not null").groupBy("up").agg(F.sum("own").alias("joined")).withColumnRenamed("up", "id")
        now = (now.join(above, "up", "left").join(below, "id", "left").select(
            "id", F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).cast("int").alias("level"),
            F.coalesce("next_top", "top").alias("top"), (F.col("own") + F.coalesce("joined", F.lit(0))).alias("own"))
            .checkpoint(eager=True))
        reach *= 2
    return now


def places(edges: DataFrame) -> DataFrame:
    """``id, level, top, direct, below`` for each member of ``edges`` (``id``, unique, and ``parent``).

    ``level`` counts the members above, ``top`` is the last of them (the member itself at the top), ``direct`` counts
    those whose parent it is, ``below`` all others that have it above them. A parent that is NULL or no member is none.
    Where the way up runs into a circle, ``level`` and ``top`` are NULL.
    """
    shared_root(edges.sparkSession)
    ids = edges.select(F.col("id").alias("parent"))
    known = edges.join(ids.withColumn("_known", F.lit(True)), "parent", "left").select(
        "id", F.when(F.col("_known"), F.col("parent")).alias("parent")).checkpoint(eager=True)
    found = _doubled(known)
    direct = known.where("parent is not null").groupBy("parent").agg(F.count("*").alias("direct")).withColumnRenamed(
        "parent", "id")
    endless = F.col("up").isNotNull()
    placed = found.select("id", F.when(~endless, F.col("level")).alias("level"), F.when(~endless, F.col("top")).alias("top"),
                          (F.col("own") - 1).alias("below"))
    circle = found.where(endless).select(F.col("up").alias("id")).distinct()
    if not circle.isEmpty():
        placed = placed.drop("below").join(_below_circles(known, circle), "id")
    return placed.join(direct, "id", "left").select(
        "id", "level", "top", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"), "below")


def _below_circles(known: DataFrame, circle: DataFrame) -> DataFrame:
    """``id, below`` where some chains run in circles: members of a circle have each other above and below them."""
    circle = circle.withColumn("_in", F.lit(True)).checkpoint(eager=True)
    # Cut open, each member of a circle is the top of what hangs from it.
    cut = _doubled(known.join(circle, "id", "left").select("id", F.when(F.col("_in").isNull(), F.col("parent")).alias("parent")))
    # The smallest id names a circle; it is found by doubling, too.
    ring = known.join(circle, "id", "left_semi").select("id", F.col("parent").alias("up"), F.col("id").alias("name"))
    ring = ring.checkpoint(eager=True)
    members, reach = ring.count(), 1
    while reach <= 2 * members:
        ahead = ring.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("name").alias("other"))
        ring = ring.join(ahead, "up").select("id", F.col("next").alias("up"), F.least("name", "other").alias("name"))
        ring = ring.checkpoint(eager=True)
        reach *= 2
    own = cut.select("id", "own")
    whole = ring.join(own, "id").groupBy("name").agg(F.sum("own").alias("all"))
    return own.join(ring.join(whole, "name").select("id", "all"), "id", "left").select(
        "id", (F.coalesce("all", "own") - 1).alias("below"))
