"""Calendar dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.text import col_of


def strict_yyyymmdd(c: str | Column) -> Column:
    """The date of exactly eight ASCII digits forming a real ``yyyyMMdd`` date, else NULL.

    20240229 parses; 20240230, 2024-02-01 and 2024021 do not (no lenient roll-over).
    """
    text = col_of(c)
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def strict_moment(c: str | Column) -> Column:
    """The moment, without a time zone, of text written exactly as ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    text = col_of(c)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast("timestamp_ntz"))


def second_of(moment: str | Column) -> Column:
    """Whole seconds since 1970 of a moment without a time zone; every day has 24 hours."""
    m = col_of(moment)
    return (F.datediff(m.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
            + F.hour(m) * 3600 + F.minute(m) * 60 + F.second(m))


def moment_text(second: str | Column) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` text of whole seconds since 1970, the reverse of :func:`second_of`."""
    s = col_of(second)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(s / 86400).cast("int"))
    of_day = F.pmod(s, F.lit(86400))
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"), F.floor(of_day / 3600), F.floor(of_day % 3600 / 60),
                           of_day % 60)


def strict_date(c: str | Column, pattern: str, what: str) -> Column:
    """Text in ``pattern`` as a date; NULL stays NULL; anything else fails the job."""
    text = col_of(c)
    parsed = F.try_to_date(text, pattern)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a {pattern} date in {what}: '"), text, F.lit("'")))
                  ).otherwise(parsed)
