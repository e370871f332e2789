"""Database tables over JDBC.

Reads are split into ``partitions`` parallel range queries on a numeric column, so no single task
pulls the whole table; every column can be read as text of any length. Connection details always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from batchlens.sources.sinks import write_text_rows


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    *,
    as_text: bool = False,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Named columns of ``table``; with ``partition_column`` the read runs as parallel id ranges.

    ``as_text`` reads every column as a string. The range split uses the numeric
    value of ``partition_column`` even when it is stored as text. Bounds only shape the ranges; rows
    outside them are still read by the first and last range.
    """
    cols = list(columns or [])
    if not cols and (as_text or partition_column):
        raise ValueError("name the columns to read as text or in ranges")
    if cols:
        sel = list(cols)
        if partition_column is not None:
            sel.append(f"CAST({partition_column} AS BIGINT) AS range_key__")
        source = f"(SELECT {', '.join(sel)} FROM {table}) t"
    else:
        source = table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if as_text:
        reader = reader.option("customSchema", ", ".join(f"{c} STRING" for c in cols))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        raise ValueError("partitioned JDBC reads need lower_bound and upper_bound")
    return (reader.option("partitionColumn", "range_key__")
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions)).load().drop("range_key__"))


def export_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str], out: str, **read_options) -> str:
    """Copy a database table to comma-separated text files, NULL as an empty field; returns ``out``."""
    return write_text_rows(read_jdbc(spark, url, table, columns, **read_options), out, ",")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists", *,
               column_types: str | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to ``table`` in save ``mode``; ``column_types`` fixes the created column types."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
