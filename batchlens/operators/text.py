"""Tokens and word counts over text lines.

Lines split on a separator with the trailing-empty rules of :func:`batchlens.functions.split_fields`;
tokens are exact text (no trimming, case kept, code-point comparison). Counting is
``explode`` + ``groupBy().count()``: the partial count inside each task collapses a hot token before the
shuffle, so skew costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from batchlens.functions.text import col_of, split_fields
from batchlens.operators.extend import portable


def tokenize(df: DataFrame, col: str = "value", sep: str = ",", keep: Sequence[str] = (),
             pos: str | None = "pos", token: str = "token") -> DataFrame:
    """One row per token: ``keep`` columns, its 1-based ``pos`` in the line (if named) and ``token``."""
    arr = split_fields(col, sep)
    if pos is None:
        return df.select(*keep, F.explode(arr).alias(token))
    staged = df.select(*keep, F.posexplode(arr).alias("_p", token))
    return staged.select(*keep, (F.col("_p") + 1).cast("int").alias(pos), token)


def word_count(df: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """``word, n``: occurrences of every distinct token, repeated lines counted each time."""
    return (tokenize(df, col, sep, pos=None, token="word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_folded(df: DataFrame, col: str = "value", sep: str = ",", unit: Sequence[str] = ()) -> DataFrame:
    """Like :func:`word_count` with every token lower-cased first (Unicode lower case).

    With ``unit`` the lines are counted per work unit, which these columns name, before the counts are summed.
    """
    tokens = tokenize(df, col, sep, keep=unit, pos=None, token="word").withColumn("word", F.lower("word"))
    counts = tokens.groupBy(*unit, "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("word").agg(F.sum("n").alias("n")) if unit else counts


def vocabulary(df: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """``word``: the distinct tokens."""
    return tokenize(df, col, sep, pos=None, token="word").distinct()


def approx_distinct_tokens(df: DataFrame, col: str = "value", sep: str = ",", rsd: float = 0.01) -> DataFrame:
    """One row, ``approx_distinct``: a HyperLogLog++ estimate of the number of distinct tokens."""
    tokens = tokenize(df, col, sep, pos=None, token="word")
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_distinct"))


def map_reduce_lines(
    df: DataFrame,
    col: str = "value",
    mapper: Callable[[Column], Column] | None = None,
    *,
    py_mapper: Callable[[str], Iterable[str]] | None = None,
    key: str = "word",
) -> DataFrame:
    """``key, n``: a caller-chosen line mapper feeding a keyed count.

    ``mapper`` turns the line column into an ``array<string>`` of keys with built-in expressions and
    stays inside generated code; ``py_mapper`` maps one line to keys in Python and runs as an
    Arrow-batched pandas UDF. Without either, lines split on commas as :func:`word_count` does.
    """
    if mapper is not None and py_mapper is not None:
        raise ValueError("give mapper or py_mapper, not both")
    if py_mapper is not None:
        fn = portable(py_mapper)

        @F.pandas_udf(ArrayType(StringType()))
        def _keys(lines):
            return lines.map(lambda s: None if s is None else list(fn(s)))

        keys = _keys(F.col(col))
    else:
        keys = (mapper or (lambda c: split_fields(c, ",")))(col_of(col))
    return df.select(F.explode(keys).alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def lines_below(df: DataFrame, root: str, path_col: str = "src_file") -> DataFrame:
    """Lines whose file lies at any depth below the directory ``root``."""
    prefix = root.rstrip("/") + "/"
    return df.where(F.col(path_col).startswith(prefix))
