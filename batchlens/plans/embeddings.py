"""Jobs over nested lists (``embeddings``: vec_id, embedding array<float>)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.positional import flat_map, map_elements
from batchlens.plans.common import read_table



def _double(x):
    return x * F.lit(2.0).cast("float")


def scale_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, doubled``: every element times 2, nesting, order and NULLs kept."""
    vecs = read_table(spark, data_dir, "embeddings")
    return map_elements(vecs, "embedding", _double, "doubled").select("vec_id", "doubled")


def flatten_scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, pos, value``: one row per element, times 2."""
    vecs = read_table(spark, data_dir, "embeddings")
    return flat_map(vecs, "embedding", _double, keep=["vec_id"])
