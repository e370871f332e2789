"""Parsing and totalling of tab-separated log lines.

Two logs are handled:

* the per-IP traffic log ``time, ip, url, traffic``. A line is valid when it has at least four fields
  (after trailing empty fields are dropped) and its traffic is blank (counts as 0) or ASCII digits.
  Anything else - a junk prefix, a leading space, ``n/a``, a truncated line - is rejected with a reason
  instead of failing the job, so one bad line cannot stop a day's totals.
* the mobile access log, whose middle fields are ragged; only positions counted from either end are
  stable, so the phone is field 2 and the byte counts are the third and second fields from the end.

Totals are plain ``groupBy().agg(sum)``: Spark aggregates partially inside every map task before the
shuffle, so a hot IP or phone ships one partial sum per task rather than all its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.checks import fail_if, strict_long
from batchlens.functions.text import col_of, field, field_from_end, is_blank, is_digits, with_split

TRAFFIC_FIELDS = ("time", "ip", "url", "traffic")


def parse_traffic_log(df: DataFrame, col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Every line with ``time, ip, url, traffic`` and ``reject_reason`` (NULL for valid lines).

    ``reject_reason`` is ``'short'`` for fewer than four fields and ``'bad_number'`` for traffic that is
    neither blank nor digits, or is beyond 64 bits. Fields past the fourth are ignored. ``traffic`` is
    NULL on rejected lines.
    """
    staged = with_split(df, keep, col, "\t")
    raw = field("_f", 4)
    number = raw.try_cast("bigint")
    reason = (F.when(F.size("_f") < 4, F.lit("short"))
              .when(~(is_blank(raw) | (is_digits(raw) & number.isNotNull())), F.lit("bad_number")))
    traffic = F.when(is_blank(raw), F.lit(0).cast("bigint")).otherwise(number)
    return staged.select(
        *keep,
        field("_f", 1).alias("time"),
        field("_f", 2).alias("ip"),
        field("_f", 3).alias("url"),
        F.when(reason.isNull(), traffic).alias("traffic"),
        reason.alias("reject_reason"),
    )


def valid_traffic(parsed: DataFrame) -> DataFrame:
    """The valid lines of :func:`parse_traffic_log`, without the reason column."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def traffic_rejects(parsed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The rejected lines of :func:`parse_traffic_log`: ``keep`` columns, ``time`` and ``reason``."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select(*keep, "time", F.col("reject_reason").alias("reason")))


def totals_with_rejects(parsed: DataFrame, key: str = "line_id") -> DataFrame:
    """Per-IP totals and the rejected lines from one pass over a parsed log.

    Valid lines group by IP (``line_id`` NULL) and collapse partially inside every task; each rejected
    line forms its own group under its unique ``key`` (``ip`` NULL) and keeps its time and reason.
    Splitting the result with :func:`split_totals` gives both outputs without reading the log twice.
    """
    rejected = F.col("reject_reason").isNotNull()
    return (parsed.groupBy(F.when(~rejected, F.col("ip")).alias("ip"), F.when(rejected, F.col(key)).alias(key))
            .agg(F.sum("traffic").cast("bigint").alias("traffic"),
                 F.first(F.when(rejected, F.col("time")), ignorenulls=True).alias("time"),
                 F.first("reject_reason", ignorenulls=True).alias("reason")))


def split_totals(combined: DataFrame, key: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """``(totals, rejects)`` from :func:`totals_with_rejects`: ``ip, traffic`` and ``key, time, reason``."""
    totals = combined.where(F.col(key).isNull()).select("ip", "traffic")
    rejects = combined.where(F.col(key).isNotNull()).select(key, "time", "reason")
    return totals, rejects


def traffic_by_ip(valid: DataFrame, key: str = "ip", value: str = "traffic") -> DataFrame:
    """Total traffic per IP as 64-bit sums (``ip, traffic``)."""
    return valid.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def repair_numeric(c: str | Column, junk: str, what: str = "value") -> Column:
    """Strict repair: remove every ``junk`` marker, then blank is 0 and digits parse; else the job fails."""
    cleaned = F.replace(col_of(c), F.lit(junk), F.lit(""))
    return fail_if(~(is_blank(cleaned) | is_digits(cleaned)),
                   F.when(is_blank(cleaned), F.lit(0).cast("bigint")).otherwise(cleaned.try_cast("bigint")),
                   F.concat(F.lit(f"unrepairable {what}: '"), col_of(c), F.lit("'")))


def repaired_traffic(df: DataFrame, junk: str = "xx", col: str = "line", key: str = "line_id") -> DataFrame:
    """``line_id, ip, traffic`` with the junk marker stripped; any short line or other junk fails the job."""
    staged = with_split(df, [key], col, "\t")
    short = F.size("_f") < 4
    return staged.select(
        key,
        field("_f", 2).alias("ip"),
        fail_if(short, repair_numeric(field("_f", 4), junk, "traffic"),
                F.concat(F.lit("short traffic line "), F.col(key).cast("string"))).alias("traffic"),
    )


def parse_access_log(df: DataFrame, col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``phone`` (field 2), ``up`` and ``down`` (third and second field from the end) as bigint.

    Counting from the end makes lines that lack the optional middle fields parse like full ones. A line
    with fewer than four fields, or byte counts that are not numbers, fail the job.
    """
    staged = with_split(df, keep, col, "\t")
    short = F.size("_f") < 4
    parsed = staged.select(
        *keep,
        field("_f", 2).alias("phone"),
        fail_if(short, strict_long(field_from_end("_f", 3), "up"), "access line with fewer than 4 fields").alias("up"),
        strict_long(field_from_end("_f", 2), "down").alias("down"),
    )
    # Always true, but as a filter it makes every line pass the checks even where the counts are not selected.
    return parsed.where("(up IS NULL OR up >= 0) AND (down IS NULL OR down >= 0)")


def traffic_by_subscriber(parsed: DataFrame, key: str = "phone", up: str = "up", down: str = "down") -> DataFrame:
    """``key, up, down, total`` with 64-bit sums per subscriber."""
    return (parsed.groupBy(key)
            .agg(F.sum(up).cast("bigint").alias(up), F.sum(down).cast("bigint").alias(down))
            .withColumn("total", F.col(up) + F.col(down)))
