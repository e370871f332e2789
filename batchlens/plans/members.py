"""Jobs over member records and cell updates (``member_lines``: ``id,name,age,sex,address``; ``cell_puts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.binary import decode_utf8, int_key4
from batchlens.functions.checks import strict_int
from batchlens.operators.cells import (
    bulk_load,
    create_cell_table,
    get_cells,
    put_cells,
    rejected_puts,
    scan_cells,
)
from batchlens.plans.common import log, read_table, run_dir
from batchlens.sources.text import split_to_text
from batchlens.workspace import unique_name

# Field order of a member line, and the column families its cells are stored in.
MEMBER_FIELDS = ["id", "name", "age", "sex", "address"]
MEMBER_FAMILIES = {"o1": ["age", "id", "name"], "o2": ["address", "sex"]}


def _empty_as_null(c: str):
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def typed_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, name, age, sex, address`` per line; empty age and sex are NULL; text kept exactly."""
    text = member_rows(read_table(spark, data_dir, "member_lines"))
    return text.select(strict_int("id", "id").alias("id"), "name",
                       strict_int(_empty_as_null("age"), "age").alias("age"),
                       _empty_as_null("sex").alias("sex"), "address")


def member_rows(lines: DataFrame, col: str = "line") -> DataFrame:
    """``id, name, age, sex, address`` as exact text from ``id,name,age,sex,address`` lines."""
    return split_to_text(lines, MEMBER_FIELDS, ",", col, keep_trailing=True)


def member_row_key(id_text: str = "id"):
    """The row key of a member: its id as 4 big-endian bytes (a bad id fails the job)."""
    return int_key4(strict_int(id_text, "id"))


def load_member_lines(lines: DataFrame, out: str, col: str = "line") -> str:
    """Bulk-loads member lines as sorted cells (families o1 and o2) into ``out``; returns ``out``."""
    return bulk_load(member_rows(lines, col), member_row_key(), MEMBER_FAMILIES, out)


def loaded_member_table(spark: SparkSession, data_dir: str) -> str:
    """Bulk-loads the member cells as sorted files and registers them as a cell table; returns its name."""
    out = run_dir(spark, "bulk_load_members")
    load_member_lines(read_table(spark, data_dir, "member_lines"), f"{out}/cells")
    return create_cell_table(spark, unique_name("member_cells"), list(MEMBER_FAMILIES), f"{out}/cells")


def bulk_load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded member cell table: ``row_key, family, qualifier, value``."""
    return spark.table(loaded_member_table(spark, data_dir))


def put_member_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table after the puts (latest valid put per cell wins), written as a new version."""
    out = run_dir(spark, "put_member_cells")
    loaded = spark.table(loaded_member_table(spark, data_dir))
    puts = read_table(spark, data_dir, "cell_puts")
    rejected_puts(puts).write.parquet(f"{out}/rejected")
    log.info("put_member_cells: puts with NULL value in %s/rejected, merged cells in %s/cells", out, out)
    put_cells(loaded, puts).write.parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells")


def get_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_key, name``: the loaded o1:name cell of every row key that received a put."""
    loaded = spark.table(loaded_member_table(spark, data_dir))
    keys = read_table(spark, data_dir, "cell_puts").select("row_key")
    return get_cells(loaded, "o1", "name", keys).select("row_key", decode_utf8("value").alias("name"))


def scan_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_key, cells``: one row per member key with its decoded ``family:qualifier`` map."""
    return scan_cells(spark.table(loaded_member_table(spark, data_dir)))
