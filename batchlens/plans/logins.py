"""Jobs over daily logins (``logins``: name, day as yyyyMMdd text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.streaks import (
    classify_days,
    day_lists,
    distinct_days,
    longest_streak,
    parse_days,
    retention,
    split_days,
    streaks,
)
from batchlens.plans.common import log, materialise, read_table, run_dir


def _days(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Valid distinct (name, date) pairs; invalid day texts go to the job's quarantine.

    One scan of the logins classifies every row; the small result is stored once and feeds both the
    quarantine (name, raw day and how many rows carried it) and the runs.
    """
    classified = materialise(classify_days(parse_days(read_table(spark, data_dir, "logins"))))
    days, quarantine = split_days(classified)
    folder = f"{run_dir(spark, job)}/quarantine"
    quarantine.write.parquet(folder)
    log.info("%s: invalid login days (name, day, rows) in %s", job, folder)
    return days


def login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, start, end, days``: every maximal run of consecutive login days, across year ends."""
    return streaks(_days(spark, data_dir, "login_streaks"))


def longest_login_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, max_days``: each user's longest run of consecutive login days."""
    return longest_streak(_days(spark, data_dir, "longest_login_streak"))


def longest_login_streak_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, year, max_days``: longest run per user and calendar year, runs cut at the year end."""
    return longest_streak(_days(spark, data_dir, "longest_login_streak_per_year"), per_year=True).select(
        "name", "year", "max_days")


def user_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, days``: each user's distinct valid login dates in ascending order."""
    parsed = parse_days(read_table(spark, data_dir, "logins"))
    return day_lists(distinct_days(parsed))


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cohort, week_no, users, cohort_size, share``: weekly retention by the week of the first login."""
    return retention(_days(spark, data_dir, "login_retention"))
