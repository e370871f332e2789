"""Text inputs.

Lines are read with ``lineSep='\\n'`` so a carriage return inside a field stays part of the text.
Compressed files (``.gz`` and other Hadoop codecs) are decoded by extension, so plain and compressed
files mix freely under one path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlens.functions.checks import strict_decimal, strict_int, strict_long
from batchlens.functions.dates import strict_date
from batchlens.functions.text import field, null_token, split_all, split_fields


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per text line: ``value``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths)


def read_tree(spark: SparkSession, root: str, with_file: bool = False) -> DataFrame:
    """Lines of every file at any depth below ``root``; with ``with_file`` also ``src_file``."""
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return df.withColumn("src_file", F.input_file_name()) if with_file else df


def read_key_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One ``key`` per line from a mix of plain and ``.gz`` key files, with ``src_file``."""
    return (read_lines(spark, path)
            .select(F.col("value").alias("key"), F.input_file_name().alias("src_file")))


def read_kv_text(spark: SparkSession, glob: str, key: str = "key", value: str = "value") -> DataFrame:
    """``key<TAB>count`` lines read through a path glob (e.g. ``out/part-*``), split at the last tab.

    Keys may be empty or hold commas and spaces but never a tab; the count must be digits or the
    job fails.
    """
    # (?s): a key may hold a carriage return or other line terminator, which "." skips by default.
    pattern = r"(?s)\A(.*)\t([^\t]*)\z"
    lines = read_lines(spark, glob)
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        strict_long(F.regexp_extract("value", pattern, 2), value).alias(value),
    )


def trim_control(c):
    """Removes leading and trailing characters up to U+0020 (spaces, tabs, line breaks, controls).

    Plain ``trim`` removes spaces only and would keep a tab.
    """
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_to_text(lines: DataFrame, names: Sequence[str], sep: str, col: str = "line",
                  keep_trailing: bool = False, trim: bool = False) -> DataFrame:
    """Positional fields of delimited lines as text columns ``names``; extra fields are ignored.

    By default trailing empty fields are dropped as in ``String.split``; with ``keep_trailing`` every
    field is kept and the last name takes the rest of the line. With ``trim`` every field loses its
    leading and trailing whitespace and control characters.
    """
    arr = split_all(col, sep, len(names)) if keep_trailing else split_fields(col, sep)
    # A generator computes the split once; filters on the fields cannot be pushed below it.
    staged = lines.select(F.inline(F.array(F.struct(arr.alias("_f")))))
    fields = [field("_f", i) for i in range(1, len(names) + 1)]
    if trim:
        fields = [trim_control(f) for f in fields]
    return staged.select(*[f.alias(n) for f, n in zip(fields, names)])


def type_text_columns(df: DataFrame, schema: StructType, *, null_text: str | None = None,
                      date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Text columns named as in ``schema`` converted to its types.

    Text equal to ``null_text`` becomes NULL. Numbers, decimals and dates must parse or the job fails,
    as a typed load should.
    """
    out = []
    for f in schema.fields:
        raw = F.col(f.name)
        if null_text is not None:
            raw = null_token(raw, null_text)
        t = f.dataType.simpleString()
        if t == "bigint":
            v = _signed_long(raw, f.name)
        elif t == "int":
            v = strict_int(raw, f.name)
        elif t.startswith("decimal"):
            v = strict_decimal(raw, f.name, f.dataType.precision, f.dataType.scale)
        elif t == "date":
            v = strict_date(raw, date_pattern, f.name)
        elif t == "string":
            v = raw
        else:
            v = raw.cast(f.dataType)
        out.append(v.alias(f.name))
    return df.select(*out)


def read_delimited(
    lines: DataFrame,
    schema: StructType,
    sep: str,
    *,
    col: str = "line",
    null_text: str | None = None,
    date_pattern: str = "yyyy-MM-dd",
    trim: bool = False,
) -> DataFrame:
    """Positional fields of delimited lines as typed columns (see :func:`type_text_columns`)."""
    text = split_to_text(lines, schema.fieldNames(), sep, col, trim=trim)
    return type_text_columns(text, schema, null_text=null_text, date_pattern=date_pattern)


def read_delimited_text(spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str,
                        **options) -> DataFrame:
    """Delimited text files (no header, no quoting) read straight into typed columns."""
    return read_delimited(read_lines(spark, path), schema, sep, col="value", **options)


def _signed_long(raw, what):
    parsed = raw.try_cast("bigint")
    bad = raw.isNotNull() & (~raw.rlike(r"\A-?[0-9]+\z") | parsed.isNull())
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), raw, F.lit("'")))).otherwise(parsed)


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str,
              partitions: int | None = None) -> DataFrame:
    """A small in-memory collection as a table, optionally spread over ``partitions``."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def from_range(spark: SparkSession, start: int, end: int, step: int = 1, partitions: int | None = None,
               name: str = "id") -> DataFrame:
    """The numbers ``start, start + step, ...`` below ``end`` as a one-column table, generated in tasks."""
    return spark.range(start, end, step, partitions).withColumnRenamed("id", name)
