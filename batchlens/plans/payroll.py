"""Jobs over the payroll table (``payroll``: id, name, salary, all text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.extend import register_scalar, sql_over
from batchlens.plans.common import read_table
from batchlens.workspace import unique_name

TAG_FUNCTION = "tag_name"


def tagged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, name, tagged``: a SQL function ``tag_name`` prefixing 'Name:' (NULL as 'null'), called from SQL."""
    register_scalar(spark, TAG_FUNCTION, "concat('Name:', coalesce(name, 'null'))", "STRING", "name STRING")
    view = unique_name("payroll")
    return sql_over(spark, f"SELECT id, name, {TAG_FUNCTION}(name) AS tagged FROM {view}",
                    {view: read_table(spark, data_dir, "payroll")})
