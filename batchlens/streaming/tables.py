"""Streaming sources and the versioned update table that a streaming aggregation maintains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or glob) read as a stream of newly arriving files, with the schema of its files.

    A file counts as new whatever its modification time, so one that was copied in late with its old time is read too.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def maintain_table(aggregated: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                   processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Starts a query writing each batch's updated aggregate rows to ``<out>/batch_id=<n>``.

    ``available_now`` processes everything present and stops; otherwise the query keeps running with
    the given ``processing_time`` trigger.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Only a replay of the same batch finds this folder: it replaces what its own failed attempt wrote.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


# Raised while no batch has been published: no folder, or one without data files.
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _versions(spark: SparkSession, out: str, snapshot: str | None, keys: Sequence[str],
              values: Sequence[str], schema: str | None) -> DataFrame | None:
    """Published batch rows (``keys, values, batch_id``), newer than ``snapshot`` when one is given."""
    try:
        versions = spark.read.parquet(out).select(*keys, *values, "batch_id")
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_YET or (schema is None and snapshot is None):
            raise
        versions = None
    if snapshot is None:
        return versions
    base = spark.read.parquet(snapshot)
    as_of = base.agg(F.max("as_of_batch")).scalar()
    older = base.select(*keys, *values, F.col("as_of_batch").alias("batch_id"))
    if versions is None:
        return older
    return older.unionByName(versions.where(F.col("batch_id") > as_of))


def current_table(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str],
                  schema: str | None = None, snapshot: str | None = None) -> DataFrame:
    """The latest version of every key's row across all published batches.

    With ``snapshot`` (written by :func:`compact`) only batches newer than the snapshot are read.
    Before the first batch is published the table is empty (with ``schema``, the DDL of the key and
    value columns, when given).
    """
    versions = _versions(spark, out, snapshot, keys, values, schema)
    if versions is None:
        return spark.createDataFrame([], schema)
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def summed_table(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str],
                 schema: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Running totals from per-batch partial sums: every value summed per key across all batches.

    With ``snapshot`` (written by :func:`compact`) the snapshot's totals plus newer batches are summed.
    """
    versions = _versions(spark, out, snapshot, keys, values, schema)
    if versions is None:
        return spark.createDataFrame([], schema)
    return versions.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def compact(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str], snapshot: str,
            summed: bool = False, previous: str | None = None) -> str:
    """Writes the current table, stamped with the last batch it covers, into the new folder ``snapshot``.

    Readers given the snapshot then read only newer batch folders, so reading cost stops growing with
    the stream's age. ``previous`` is an earlier snapshot to start from. Old batch folders are left
    where they are; removing them is the caller's decision. Returns ``snapshot``.
    """
    versions = _versions(spark, out, previous, keys, values, None)
    as_of = versions.agg(F.max("batch_id")).first()[0]
    table = (summed_table if summed else current_table)(spark, out, keys, values, snapshot=previous)
    table.withColumn("as_of_batch", F.lit(as_of).cast("bigint")).write.mode("errorifexists").parquet(snapshot)
    return snapshot
