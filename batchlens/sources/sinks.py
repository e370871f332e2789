"""Text sinks and previews.

Writers take the output folder and a save ``mode``. They refuse an existing folder by default; a caller
that wants a rerun to replace its earlier output passes ``mode="overwrite"`` (or calls
:func:`overwrite_output`). Files are written with ``lineSep='\\n'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import col_of


def overwrite_output(df: DataFrame, out: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write ``df`` to ``out`` in ``fmt``, replacing what a previous run left there; returns ``out``."""
    df.write.mode(mode).format(fmt).save(out)
    return out


def write_text_rows(df: DataFrame, out: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """One line per row: the fields as text joined by ``sep``, NULL written as an empty field."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).option("lineSep", "\n").text(out)
    return out


def write_kv_text(df: DataFrame, key: str, value: str, out: str, files: int | None = None,
                  mode: str = "errorifexists") -> str:
    """``key<TAB>value`` part files, each sorted by key.

    With ``files`` the keys are hash-spread over that many files; otherwise the current partitioning
    (typically the aggregation's, already clustered by key) is kept, so no extra shuffle is added.
    """
    data = df.repartition(files, key) if files else df
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    (data.sortWithinPartitions(key).select(line.alias("value"))
     .write.mode(mode).option("lineSep", "\n").text(out))
    return out


def write_formatted(df: DataFrame, template: str, cols: Sequence[str | Column], out: str,
                    sort_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """One labelled line per row, ``format_string(template, *cols)``; e.g. ``'IP:%s Traffic:%d'``."""
    data = df.sortWithinPartitions(*sort_by) if sort_by else df
    (data.select(F.format_string(template, *[col_of(c) for c in cols]).alias("value"))
     .write.mode(mode).option("lineSep", "\n").text(out))
    return out


def read_formatted(spark, out: str, pattern: str, names: Sequence[str]):
    """Parse labelled lines written by :func:`write_formatted` back into text columns."""
    lines = spark.read.option("lineSep", "\n").text(out)
    return lines.select(*[F.regexp_extract("value", pattern, i + 1).alias(n) for i, n in enumerate(names)])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` (planned as a per-partition top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
