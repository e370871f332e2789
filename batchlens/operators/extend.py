"""Extension points: per-task transforms, named SQL functions, grouped Python functions, SQL over views.

These are the only places where caller-supplied Python runs inside tasks, always Arrow-batched.
"""

from __future__ import annotations

import os
import sys
import sysconfig
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType


def _installed(path: str) -> bool:
    roots = {sysconfig.get_paths()[k] for k in ("stdlib", "platstdlib", "purelib", "platlib")}
    return any(os.path.abspath(path).startswith(os.path.abspath(r) + os.sep) for r in roots)


def portable(fn: Callable) -> Callable:
    """Lets ``fn`` travel to Python workers by value, so executors need not have its module installed.

    Functions of the standard library or of installed packages are left to be imported by name.
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    path = getattr(module, "__file__", None)
    if module is not None and module.__name__ != "__main__" and path and not _installed(path):
        cloudpickle.register_pickle_by_value(module)
    return fn


def map_partitions(df: DataFrame, fn: Callable, schema: StructType | str,
                   setup: Callable[[], object] | None = None,
                   cleanup: Callable[[object], None] | None = None) -> DataFrame:
    """Runs ``fn(batch, state)`` over the Arrow record batches of every task.

    ``setup`` runs once per task before the first batch and its result is passed to every call;
    ``cleanup`` runs once after the last batch, also when the task fails.
    """

    for f in (fn, setup, cleanup):
        if f is not None:
            portable(f)

    def run(batches: Iterator) -> Iterator:
        state = setup() if setup is not None else None
        try:
            for batch in batches:
                yield fn(batch, state)
        finally:
            if cleanup is not None:
                cleanup(state)

    return df.mapInArrow(run, schema)


def register_scalar(spark: SparkSession, name: str, body: str | Callable, returns: str,
                    params: str = "x STRING") -> None:
    """Registers a named scalar function callable from SQL.

    With SQL text as ``body`` it is a SQL function (``RETURN body``) that stays inside generated code;
    with a Python callable of one value it runs in Python workers on Arrow batches (the slow path).
    """
    if isinstance(body, str):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
        return
    fn = portable(body)

    def per_batch(values):
        return values.map(lambda v: None if v is None else fn(v))

    spark.udf.register(name, pandas_udf(per_batch, returns))


def reduce_groups(df: DataFrame, keys: Iterable[str], fn: Callable, schema: StructType | str) -> DataFrame:
    """Arbitrary function from one key's rows (a pandas DataFrame) to zero or more rows.

    Each group is materialised in one Python worker, so use it only where groups are bounded; the
    library's own operators never do.
    """
    return df.groupBy(*keys).applyInPandas(portable(fn), schema)


def sql_over(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Registers each DataFrame as a temporary view under its name and answers ``query``."""
    for view, frame in tables.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(query)


def conform(spark: SparkSession, data, schema: StructType | str) -> DataFrame:
    """Tuples, rows or a DataFrame as a DataFrame of ``schema`` (columns matched by name for DataFrames)."""
    if isinstance(data, DataFrame):
        target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        return data.to(target)
    return spark.createDataFrame(data, schema)
