"""Runs of consecutive days per key (login streaks) and per-key day lists.

Days arrive as ``yyyyMMdd`` text. Only exactly eight digits forming a real date count (20240229 yes,
20240230 no); NULL days are skipped and other invalid days go to a quarantine. Duplicate days of a key
collapse first - with partial aggregation, so even a user owning a large share of all rows ships at
most one row per distinct day and task. After that a key has at most one row per calendar day, which
bounds the per-key window: consecutive days minus their rank share an anchor date, and each
(key, anchor) group is one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.dates import strict_yyyymmdd


def parse_days(df: DataFrame, key: str = "name", day: str = "day") -> DataFrame:
    """``key``, the raw ``day`` text and ``date`` (NULL when the text is not a valid day)."""
    return df.select(key, day, strict_yyyymmdd(day).alias("date"))


def invalid_days(parsed: DataFrame, key: str = "name", day: str = "day") -> DataFrame:
    """Rows of :func:`parse_days` whose non-NULL day text is not a valid date: ``key, day``."""
    return parsed.where(F.col(day).isNotNull() & F.col("date").isNull()).select(key, day)


def classify_days(parsed: DataFrame, key: str = "name", day: str = "day") -> DataFrame:
    """One pass over parsed days: ``key, date, bad_day, rows``.

    Valid rows collapse to one row per (key, date) with ``bad_day`` NULL; rows whose day text is not a
    valid date collapse to one row per (key, text) with ``date`` NULL; NULL days are skipped. ``rows``
    counts the input rows behind each output row, so the quarantine keeps every bad row.
    """
    invalid = F.col(day).isNotNull() & F.col("date").isNull()
    return (parsed.where(F.col("date").isNotNull() | invalid)
            .groupBy(key, "date", F.when(invalid, F.col(day)).alias("bad_day"))
            .agg(F.count(F.lit(1)).alias("rows")))


def split_days(classified: DataFrame, key: str = "name") -> tuple[DataFrame, DataFrame]:
    """``(days, quarantine)`` from :func:`classify_days`: ``key, date`` and ``key, day, rows``."""
    days = classified.where(F.col("date").isNotNull()).select(key, "date")
    bad = classified.where(F.col("bad_day").isNotNull()).select(key, F.col("bad_day").alias("day"), "rows")
    return days, bad


def distinct_days(parsed: DataFrame, key: str = "name") -> DataFrame:
    """``key, date`` for every valid day of a key, once."""
    return parsed.where(F.col("date").isNotNull()).select(key, "date").distinct()


def streaks(days: DataFrame, key: str = "name", date: str = "date", per_year: bool = False) -> DataFrame:
    """``key[, year], start, end, days``: one row per maximal run of consecutive dates.

    ``days`` must hold each (key, date) once. With ``per_year`` runs are cut at the year end and
    ``year`` is added.
    """
    part = [key] + (["year"] if per_year else [])
    staged = days.withColumn("year", F.year(date)) if per_year else days
    w = Window.partitionBy(*part).orderBy(date)
    anchored = staged.withColumn("_anchor", F.date_sub(date, F.row_number().over(w)))
    return (anchored.groupBy(*part, "_anchor")
            .agg(F.min(date).alias("start"), F.max(date).alias("end"), F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_anchor"))


def longest_streak(days: DataFrame, key: str = "name", date: str = "date", per_year: bool = False) -> DataFrame:
    """``key[, year], max_days``: the longest run per key (per key and year with ``per_year``)."""
    runs = streaks(days, key, date, per_year)
    part = [key] + (["year"] if per_year else [])
    return runs.groupBy(*part).agg(F.max("days").alias("max_days"))


def day_lists(days: DataFrame, key: str = "name", date: str = "date", out: str = "days") -> DataFrame:
    """``key, days``: each key's distinct dates in ascending order (bounded by the calendar)."""
    return days.groupBy(key).agg(F.sort_array(F.collect_list(date)).alias(out))


def retention(days: DataFrame, key: str = "name", date: str = "date") -> DataFrame:
    """``cohort, week_no, users, cohort_size, share``: how many users of each first week came back in later weeks.

    ``cohort`` is the Monday of the week of a user's first day, ``week_no`` counts whole weeks from there. Weeks without
    a returning user give no row.
    """
    monday = F.trunc(date, "week")
    # A set of weeks per user: bounded by the calendar, and built from partial sets.
    weeks = days.groupBy(key).agg(F.min(monday).alias("cohort"), F.collect_set(monday).alias("weeks"))
    users = (weeks.select("cohort", F.explode("weeks").alias("week"))
             .groupBy("cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("week_no"))
             .agg(F.count("*").alias("users")))
    # Every user of a cohort logged in during its first week.
    size = F.max(F.when(F.col("week_no") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return users.withColumn("cohort_size", size).withColumn("share", F.col("users") / F.col("cohort_size"))
