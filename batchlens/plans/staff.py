"""Jobs over employee records (``staff_lines``: space-separated ``empno ename job mgr hiredate sal comm deptno``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from batchlens.functions.binary import encode_utf8
from batchlens.operators.cells import (
    cells_to_columns,
    create_cell_table,
    headcount_by_cell,
    rows_to_cells,
    save_cells,
)
from batchlens.operators.hierarchy import places
from batchlens.plans.common import materialise, read_table, run_dir
from batchlens.sources.text import split_to_text, type_text_columns
from batchlens.workspace import unique_name

# Positional fields of an employee line and their types.
STAFF_SCHEMA = StructType([
    StructField("empno", LongType()),
    StructField("ename", StringType()),
    StructField("job", StringType()),
    StructField("mgr", LongType()),
    StructField("hiredate", DateType()),
    StructField("sal", DecimalType(10, 2)),
    StructField("comm", DecimalType(10, 2)),
    StructField("deptno", IntegerType()),
])
STAFF_FIELDS = STAFF_SCHEMA.fieldNames()
# Hire dates are written without zero padding, e.g. 1991-2-22.
HIRE_DATE_PATTERN = "yyyy-M-d"


def _staff_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_to_text(read_table(spark, data_dir, "staff_lines"), STAFF_FIELDS, " ", "line")


def _typed(text: DataFrame) -> DataFrame:
    return type_text_columns(text, STAFF_SCHEMA, null_text="null", date_pattern=HIRE_DATE_PATTERN)


def parse_staff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows; the text ``null`` is NULL; a line that does not parse fails the job."""
    return materialise(_typed(_staff_text(spark, data_dir)))


def staff_cell_table(spark: SparkSession, data_dir: str) -> str:
    """Loads employee lines into a new cell table (family ``info``, text row key = empno); returns its name."""
    # One row per employee before the eight-fold expansion; where repeated lines differ, the greatest text of each field stays.
    text = _staff_text(spark, data_dir).groupBy("empno").agg(*[F.max(c).alias(c) for c in STAFF_FIELDS[1:]])
    cells = rows_to_cells(text, encode_utf8("empno"), {"info": STAFF_FIELDS})
    name = create_cell_table(spark, unique_name("staff_cells"), ["info"], run_dir(spark, "staff_cells"))
    save_cells(spark, cells, name)
    return name


def staff_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee cell table: ``row_key, family, qualifier, value`` with values as written."""
    return spark.table(staff_cell_table(spark, data_dir))


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """``deptno, n``: employees per department, read back from the cell table."""
    cells = spark.table(staff_cell_table(spark, data_dir))
    return headcount_by_cell(cells, "info", "deptno", out="deptno")


def staff_cells_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee cells pivoted back to typed rows; equals the distinct parsed lines."""
    cells = spark.table(staff_cell_table(spark, data_dir))
    return _typed(cells_to_columns(cells, "info", STAFF_FIELDS).drop("row_key")).select(
        *[F.col(c) for c in STAFF_FIELDS])


def staff_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``empno, level, top, direct, reports``: each employee's place in the management tree.

    Repeated lines count once; two different records of one employee fail the job.
    """
    records = _typed(_staff_text(spark, data_dir)).distinct().where("empno is not null")
    one = records.groupBy("empno").agg(F.count("*").alias("n"), F.first("mgr").alias("mgr"))
    twice = F.raise_error(F.concat(F.lit("different records of employee "), F.col("empno").cast("string")))
    edges = one.select(F.when(F.col("n") > 1, twice.cast("bigint")).otherwise(F.col("empno")).alias("id"),
                       F.col("mgr").alias("parent"))
    return places(edges).select(F.col("id").alias("empno"), "level", "top", "direct", F.col("below").alias("reports"))
