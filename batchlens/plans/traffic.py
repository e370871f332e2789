"""Jobs over the per-IP traffic log (``traffic_lines``: line_id, src_file, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.dates import moment_text, second_of, strict_moment
from batchlens.functions.text import field, split_fields, whitespace_tokens, with_split
from batchlens.operators.bloom import bloom_build, bloom_join, bloom_probe
from batchlens.operators.logs import (
    parse_traffic_log as parse_lines,
    repaired_traffic as repair_lines,
    split_totals,
    traffic_by_ip,
    totals_with_rejects,
    traffic_rejects,
    valid_traffic,
)
from batchlens.operators.positional import sample_rows, with_index, with_partition_id
from batchlens.operators.ranking import first_last, top_n
from batchlens.operators.relational import group_values
from batchlens.operators.sessions import join_slots, slot_of
from batchlens.operators.skew import copartitioned_join, partition_by_key, salted_count
from batchlens.plans.common import log, materialise, read_table, run_dir
from batchlens.sources.published import show_latest
from batchlens.sources.sinks import preview, write_formatted
from batchlens.sources.trees import read_written_tree, write_tree
from batchlens.workspace import sql_string, unique_name

# Text line written for each IP by the per-IP totals job.
TOTALS_LABEL = "IP:%s Traffic:%d"
# Idle seconds that a visit may hold.
IDLE = 1800
ARCHIVE_SCHEMA = "line_id bigint, time string, ip string, url string, traffic bigint, day date"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "traffic_lines"))


def _ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, ip`` for lines with at least two fields."""
    lines = read_table(spark, data_dir, "traffic_lines")
    staged = with_split(lines, ["line_id"], "line", "\t")
    return staged.where(F.size("_f") >= 2).select("line_id", field("_f", 2).alias("ip"))


def _watch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, key_file, copies``: each listed key once per file, with the number of its rows there."""
    keys = read_table(spark, data_dir, "watch_keys").where(F.length("key") > 0)
    return keys.groupBy("key", F.col("src_file").alias("key_file")).agg(F.count("*").cast("int").alias("copies"))


def _each_copy(joined: DataFrame) -> DataFrame:
    return joined.select("line_id", "ip", F.explode(F.array_repeat("key_file", F.col("copies"))).alias("key_file"))


def ip_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the dirty log, quarantines bad lines with their time field, totals traffic per IP and
    writes one ``IP:<ip> Traffic:<n>`` line per IP; returns ``ip, traffic``. The view ``ip_traffic_totals_text``
    shows the lines of the latest run."""
    out = run_dir(spark, "ip_traffic_totals")
    # One scan of the log yields both outputs; the small combined result is stored once.
    combined = materialise(totals_with_rejects(_parsed(spark, data_dir)))
    totals, rejects = split_totals(combined)
    rejects.write.parquet(f"{out}/rejects")
    write_formatted(totals, TOTALS_LABEL, ["ip", "traffic"], f"{out}/totals")
    show_latest(spark, "ip_traffic_totals_text", f"{out}/totals", "text")
    log.info("ip_traffic_totals: rejected lines (line_id, time, reason) in %s/rejects, totals in %s/totals", out, out)
    return totals


def traffic_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, reason`` for every line the per-IP job rejects."""
    return traffic_rejects(_parsed(spark, data_dir)).select("line_id", "reason")


def parse_traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid lines: ``line_id, time, ip, url, traffic``."""
    return valid_traffic(_parsed(spark, data_dir)).select("line_id", "time", "ip", "url", "traffic")


def repaired_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse stripping the ``xx`` junk marker; any other bad line fails the job."""
    return materialise(repair_lines(read_table(spark, data_dir, "traffic_lines"), junk="xx"))


def top_ips_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, ip, traffic`` of the three IPs with most valid traffic (ties broken by ip)."""
    totals = traffic_by_ip(valid_traffic(_parsed(spark, data_dir)))
    return top_n(totals, [F.desc("traffic"), F.asc("ip")], 3).select("rank", "ip", "traffic")


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row, ``approx_distinct``: HyperLogLog++ estimate of distinct IPs among valid lines."""
    valid = valid_traffic(_parsed(spark, data_dir))
    return valid.agg(F.approx_count_distinct("ip", 0.01).cast("bigint").alias("approx_distinct"))


def first_last_url_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip, first_url, last_url`` in log-time order (time text, then line_id)."""
    valid = valid_traffic(_parsed(spark, data_dir))
    return first_last(valid, ["ip"], "url", ["time", "line_id"], "first_url", "last_url")


def ip_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip, paths``: sorted distinct URL paths (up to the first '?') of each IP."""
    valid = valid_traffic(_parsed(spark, data_dir))
    paths = valid.select("ip", F.substring_index("url", "?", 1).alias("path"))
    return group_values(paths, ["ip"], "path", distinct=True, out="paths")


def preview_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty lines by line_id."""
    return preview(read_table(spark, data_dir, "traffic_lines"), 20, [F.asc("line_id")])


def sample_traffic_lines(spark: SparkSession, data_dir: str, seed: int = 20260601) -> DataFrame:
    """A repeatable 20% Bernoulli sample of whole lines keyed by line_id."""
    return sample_rows(read_table(spark, data_dir, "traffic_lines"), 0.2, seed, key="line_id")


def indexed_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, idx``: gap-free 0-based positions in line_id order."""
    ids = read_table(spark, data_dir, "traffic_lines").select("line_id")
    return with_index(ids, ["line_id"], "idx").select("line_id", "idx")


def partition_by_ip(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """``line_id, ip, part``: lines hash-partitioned on the IP (NULL when missing) into 8 parts."""
    lines = read_table(spark, data_dir, "traffic_lines")
    with_ip = lines.select("line_id", field(split_fields("line", "\t"), 2).alias("ip"))
    return with_partition_id(partition_by_key(with_ip, partitions, "ip"), "part")


def salted_ip_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip, n``: lines per IP counted per (ip, salt) with 3 salts, then summed."""
    return salted_count(_ips(spark, data_dir), ["ip"], salts=3, salt_from=["line_id"])


def bloom_filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the 1% filter over the non-empty watched keys, saves its words with m and k as a catalog
    table, and returns ``n, m, k``."""
    out = run_dir(spark, "bloom_filter_build")
    bf = bloom_build(read_table(spark, data_dir, "watch_keys"), "key", 0.01, out=f"{out}/filter")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {unique_name('watch_filter')} USING parquet "
              f"LOCATION {sql_string(out + '/filter')}")
    return bf.summary(spark)


def bloom_probe_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, token`` for every whitespace token of the IP field that passes the key filter."""
    out = run_dir(spark, "bloom_probe_traffic")
    bf = bloom_build(read_table(spark, data_dir, "watch_keys"), "key", 0.01, out=f"{out}/filter")
    # The lines stay where the scan put them: the filter travels to every task instead.
    lines = read_table(spark, data_dir, "traffic_lines")
    staged = with_split(lines, ["line_id"], "line", "\t").where(F.size("_f") >= 2)
    tokens = staged.select("line_id", F.explode(whitespace_tokens(field("_f", 2))).alias("token"))
    return bloom_probe(tokens, "token", bf)


def watched_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, ip`` of lines whose IP is a listed key: filter-pruned, then an exact semi-join."""
    out = run_dir(spark, "watched_traffic_lines")
    bf = bloom_build(read_table(spark, data_dir, "watch_keys"), "key", 0.01, out=f"{out}/filter")
    return bloom_join(_ips(spark, data_dir), bf.keys, "ip", "key", bf, how="left_semi")


def watched_traffic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, ip, key_file``: every (line, key row) pair with ip = key."""
    # A line can have very many pairs, so lines are dealt evenly, however few files hold them.
    ips, keys = _ips(spark, data_dir).repartition("line_id"), _watch_keys(spark, data_dir)
    return _each_copy(ips.join(keys, ips["ip"] == keys["key"]))


def bucketed_watch_join(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The same pairs as :func:`watched_traffic_join`, joined from tables bucketed on the IP.

    There are as many buckets as the session has shuffle partitions, unless the caller names a number.
    The lines of an IP that would fill several buckets are spread over as many, by line_id, while the
    join still moves no data.
    """
    out = run_dir(spark, "bucketed_watch_join")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = copartitioned_join(spark, _ips(spark, data_dir), _watch_keys(spark, data_dir), "ip", "key",
                                buckets, out, spread_by=["line_id"])
    return _each_copy(joined)


def _timed(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``moment``; a valid line whose time is no real moment is rejected as ``bad_time``."""
    timed = parsed.withColumn("moment", strict_moment("time"))
    return timed.withColumn("reject_reason", F.coalesce("reject_reason", F.when(F.col("moment").isNull(), F.lit("bad_time"))))


def traffic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the log into a table partitioned by day: ``line_id, day, time, ip, url, traffic``.

    Lines with exactly the same text are deliveries of one line; the one with the lowest ``line_id`` stays. Every
    rejected line goes to the quarantine with its reason. The view ``traffic_archive`` shows the latest run's table, so a
    rerun replaces the earlier rows, and the view ``traffic_archive_rejects`` its quarantine.
    """
    out = run_dir(spark, "traffic_archive")
    lines = read_table(spark, data_dir, "traffic_lines")
    parsed = _timed(parse_lines(lines, keep=["line_id", "line"]))
    # Deliveries of a valid line collapse within each task first; rejected lines stay apart by their id.
    rejected = F.when(F.col("reject_reason").isNotNull(), F.col("line_id"))
    once = materialise(parsed.groupBy("line", rejected.alias("rejected")).agg(F.min("line_id").alias("line_id")))
    rejects = _timed(parse_lines(once.where("rejected is not null")))
    rejects.select("line_id", F.col("reject_reason").alias("reason")).write.parquet(f"{out}/rejects")
    rows = _timed(parse_lines(once.where("rejected is null"))).select(
        "line_id", "time", "ip", "url", "traffic", F.col("moment").cast("date").alias("day"))
    # A day's rows meet in few files, and a day with many rows is split over several tasks.
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out}/table")
    show_latest(spark, "traffic_archive_rejects", f"{out}/rejects")
    stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/table")
    if not rows.isEmpty():  # a view takes its columns from the files
        show_latest(spark, "traffic_archive", f"{out}/table")
    return stored.select("line_id", "day", "time", "ip", "url", "traffic")


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip, start, end, hits, traffic`` of each visit: lines of an IP at most 30 idle minutes apart.

    Lines whose time is no real moment are quarantined with their reason, like those that don't parse.
    """
    timed = _timed(_parsed(spark, data_dir)).withColumn("second", second_of("moment"))
    good = F.col("reject_reason").isNull()
    # One pass: valid lines collapse per IP and half hour, rejected ones stay apart by their id.
    slots = materialise(timed.groupBy(
        F.when(good, F.col("ip")).alias("ip"), F.when(good, slot_of("second", IDLE)).alias("slot"),
        F.when(~good, F.col("line_id")).alias("line_id"))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"), F.count("*").alias("hits"),
             F.sum("traffic").alias("traffic"), F.first("reject_reason").alias("reason")))
    folder = f"{run_dir(spark, 'traffic_sessions')}/rejects"
    slots.where("line_id is not null").select("line_id", "reason").write.parquet(folder)
    log.info("traffic_sessions: rejected lines (line_id, reason) in %s", folder)
    found = join_slots(slots.where("line_id is null"), ["ip"], IDLE, ["hits", "traffic"])
    return found.select("ip", moment_text("first").alias("start"), moment_text("last").alias("end"), "hits", "traffic")


def watch_file_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src_file, keys, seen, traffic`` per key file: its distinct keys, those seen in the log, and their traffic.

    The keys are first written as text files, one per line, and those named ``.gz`` compressed; all is read from there.
    """
    root = f"{run_dir(spark, 'watch_file_hits')}/keys"
    keys = read_table(spark, data_dir, "watch_keys")
    write_tree(keys, root, "src_file", ["key"], "key", plain_names=False)
    listed = read_written_tree(spark, root).select("src_file", F.col("value").alias("key")).distinct()
    totals = traffic_by_ip(valid_traffic(_parsed(spark, data_dir))).withColumnRenamed("ip", "key")
    return (listed.join(totals, "key", "left").groupBy("src_file")
            .agg(F.count_if(F.length("key") > 0).alias("keys"),
                 F.count_if((F.length("key") > 0) & F.col("traffic").isNotNull()).alias("seen"),
                 F.coalesce(F.sum(F.when(F.length("key") > 0, F.col("traffic"))), F.lit(0)).cast("bigint").alias("traffic")))
