"""Streaming word count, per-IP traffic totals and per-phone traffic totals.

Parsing is shared with the batch jobs, so a finished stream equals the batch result on the same input.
There is no watermark: arrival order and log time never drop a line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators.logs import parse_access_log, parse_traffic_log, split_totals, totals_with_rejects
from batchlens.operators.text import tokenize
from batchlens.streaming.tables import current_table, maintain_table, stream_table, summed_table
from batchlens.workspace import state_dir


def start_word_count(lines: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Maintains ``word, n`` over a stream of ``value`` lines (comma-separated tokens)."""
    counts = (tokenize(lines, "value", ",", pos=None, token="word").groupBy("word")
              .agg(F.count(F.lit(1)).alias("n")))
    return maintain_table(counts, out, checkpoint, **trigger)


def start_ip_traffic_totals(lines: DataFrame, out: str, checkpoint: str, rejects: str, *,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keeps per-IP traffic totals over a stream of traffic lines; rejected lines go to ``rejects``.

    One query, one read of every micro-batch: the batch is aggregated once into per-IP partial sums and
    rejected lines (see :func:`batchlens.operators.logs.totals_with_rejects`), that small result is
    persisted, and both parts are written under the batch id - a replayed batch overwrites its own
    output, so nothing is lost or counted twice. :func:`summed_table` gives the running totals.
    """
    parsed = parse_traffic_log(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        combined = totals_with_rejects(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            totals, bad = split_totals(combined)
            # Only a replay of the same batch finds these folders: it replaces its own earlier attempt.
            totals.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
            bad.select("line_id", "reason").write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        finally:
            combined.unpersist()

    writer = parsed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def start_subscriber_traffic(lines: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Maintains ``phone, up, down`` over a stream of access log lines."""
    totals = (parse_access_log(lines).groupBy("phone")
              .agg(F.sum("up").cast("bigint").alias("up"), F.sum("down").cast("bigint").alias("down")))
    return maintain_table(totals, out, checkpoint, **trigger)


FILES_PER_BATCH = 1000


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A glob that matches this name only lets one file or a folder of files serve as the stream's source; a backlog of files is
    # taken in micro-batches of bounded size rather than as one batch.
    return stream_table(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", max_files_per_trigger=FILES_PER_BATCH)


def _state(spark: SparkSession, job: str, data_dir: str, state: str | None) -> str:
    return state.rstrip("/") if state else state_dir(spark, job, data_dir.rstrip("/"))


def streaming_word_count(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Runs the streaming word count over ``word_lines`` to the end of its input; returns ``word, n``.

    Progress and counts stay in the folder ``state`` (by default one per input folder), so the next run reads
    only the files that have arrived since.
    """
    run = _state(spark, "streaming_word_count", data_dir, state)
    q = start_word_count(_table_stream(spark, data_dir, "word_lines"), f"{run}/counts", f"{run}/checkpoint")
    q.awaitTermination()
    return current_table(spark, f"{run}/counts", ["word"], ["n"], "word string, n bigint")


def streaming_ip_traffic_totals(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Runs the streaming per-IP totals over ``traffic_lines``; returns ``ip, traffic``. It resumes from ``state``."""
    run = _state(spark, "streaming_ip_traffic_totals", data_dir, state)
    q = start_ip_traffic_totals(_table_stream(spark, data_dir, "traffic_lines"), f"{run}/totals",
                                f"{run}/checkpoint", f"{run}/rejects")
    q.awaitTermination()
    return summed_table(spark, f"{run}/totals", ["ip"], ["traffic"], "ip string, traffic bigint")


def streaming_subscriber_traffic(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Runs the streaming per-phone totals over ``access_lines``; returns ``phone, up, down, total``. It resumes
    from ``state``."""
    run = _state(spark, "streaming_subscriber_traffic", data_dir, state)
    q = start_subscriber_traffic(_table_stream(spark, data_dir, "access_lines"), f"{run}/totals",
                                 f"{run}/checkpoint")
    q.awaitTermination()
    current = current_table(spark, f"{run}/totals", ["phone"], ["up", "down"], "phone string, up bigint, down bigint")
    return current.withColumn("total", F.col("up") + F.col("down"))
