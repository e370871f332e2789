"""Jobs over the mobile access log (``access_lines``: line_id, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import field, with_split
from batchlens.operators.logs import parse_access_log as parse_lines, traffic_by_subscriber
from batchlens.operators.positional import with_index
from batchlens.plans.common import materialise, read_table, run_dir
from batchlens.sources.published import show_latest
from batchlens.sources.sinks import write_formatted

# Text line written for each phone by the subscriber totals job.
SUBSCRIBER_LABEL = "Access{phone='%s', up=%d, down=%d, sum=%d}"


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, phone, up, down`` for every line."""
    return parse_lines(read_table(spark, data_dir, "access_lines"))


def subscriber_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per phone, also written as one labelled line per phone; returns ``phone, up, down, total``.

    The view ``subscriber_traffic_totals_text`` shows the lines of the latest run.
    """
    out = run_dir(spark, "subscriber_traffic_totals")
    totals = materialise(traffic_by_subscriber(parse_lines(read_table(spark, data_dir, "access_lines"))))
    write_formatted(totals, SUBSCRIBER_LABEL, ["phone", "up", "down", "total"], f"{out}/totals")
    show_latest(spark, "subscriber_traffic_totals_text", f"{out}/totals", "text")
    return totals


def subscriber_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``phone, host, bytes, rank``: bytes up and down for each host of a phone, the busiest host first.

    The host is field 5, where at least five fields follow it. A phone with very many hosts is ranked by many tasks.
    """
    lines = read_table(spark, data_dir, "access_lines")
    host = F.when(F.size("_f") >= 10, F.nullif(field("_f", 5), F.lit("")))
    # The line travels through the parser's checks once, beside its host.
    hosts = with_split(lines, ["line_id", "line"], "line", "\t").select("line_id", "line", host.alias("host"))
    total = (parse_lines(hosts, keep=["host"]).groupBy("phone", "host")
             .agg(F.sum(F.col("up") + F.col("down")).cast("bigint").alias("bytes")))
    placed = with_index(total, [F.desc("bytes"), F.asc_nulls_last("host")], "place", group_by=["phone"])
    return placed.select("phone", "host", "bytes", (F.col("place") + 1).cast("int").alias("rank"))
