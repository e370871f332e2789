"""General projections, filters, joins and aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.operators import relational as rel
from batchlens.plans import traffic


@pytest.fixture
def rows(spark):
    data = [("a", 1, 10), ("a", 1, None), ("a", 2, 30), ("b", 1, 7), ("b", 2, -7), ("c", 3, None)]
    return spark.createDataFrame(data, "k string, g int, v int")


def test_project_and_chained_filters_equal_one_conjunction(spark):
    df = spark.range(1, 5)
    chained = rel.filter_rows(df, F.col("id") % 2 == 0, F.col("id") > 2)
    together = df.where((F.col("id") % 2 == 0) & (F.col("id") > 2))
    assert [r.id for r in chained.collect()] == [r.id for r in together.collect()] == [4]
    assert rel.project(df, (F.col("id") * 2).alias("d")).columns == ["d"]


def test_inner_join_many_to_many(spark):
    left = spark.createDataFrame([(0, "x"), (0, "y"), (1, "z"), (9, "w")], "k int, l string")
    right = spark.createDataFrame([(0, "p"), (0, "q"), (1, "r")], "k int, r string")
    assert rel.inner_join(left, right, "k").count() == 5


def test_distinct_counts_under_predicates(rows):
    got = rel.count_distinct_where(rows, "k", {"g1": F.col("g") == 1, "big": F.col("v") > 8, "none": F.lit(False)})
    assert tuple(got.first()) == (2, 1, 0)


def test_means_and_truncation(spark, rows):
    assert rows.agg(rel.mean_where(rows, "v", F.col("k") == "a")).first()[0] == 20.0
    assert dict(rel.group_mean(rows, ["k"], "v").collect()) == {"a": 20.0, "b": 0.0, "c": None}
    odd = spark.createDataFrame([("n", -7), ("n", 0)], "k string, v int")
    assert rel.group_mean_truncated(odd, ["k"], "v").first().mean == -3
    assert dict(rel.group_mean_truncated(rows, ["k"], "v", divisor=3).collect())["a"] == 13
    assert rel.mean_of_totals(rows, "k", "v").first().mean_total == pytest.approx(20.0)


def test_extremes_numeric_and_text(spark):
    df = spark.createDataFrame([("x", 99), ("x", 100), ("x", None)], "k string, v int")
    assert tuple(rel.extremes(df, ["k"], "v").first()) == ("x", 99, 100)
    assert tuple(rel.extremes(df, ["k"], "v", as_text=True).first()) == ("x", "100", "99")
    assert tuple(rel.extremes_as_text(df, ["k"], "v").first()) == ("x", "100", "99")


def test_groups_having_and_reduce(rows):
    assert rel.count_groups_having(rows, "k", "v", 0).first().n == 1
    assert rel.count_groups_having(rows, "k", "v", 0, where=F.col("g") == 1).first().n == 2
    got = dict((r.k, (r.s, r.c)) for r in rel.reduce_by_key(rows, ["k"], F.sum("v").alias("s"),
                                                              F.count("v").alias("c")).collect())
    assert got == {"a": (40, 2), "b": (0, 2), "c": (None, 0)}


def test_group_values_sorted_distinct(rows):
    got = dict(rel.group_values(rows, ["k"], "g").collect())
    assert got == {"a": [1, 2], "b": [1, 2], "c": [3]}
    assert dict(rel.group_values(rows, ["k"], "g", distinct=False).collect())["a"] == [1, 1, 2]


@pytest.mark.parametrize("method", ["join", "window"])
def test_group_stats_on_every_row(rows, method):
    out = rel.with_group_stats(rows, "k", "v", method)
    assert out.count() == 6
    got = {(r.k, r.total, r.mean) for r in out.collect()}
    assert got == {("a", 40, 20.0), ("b", 0, 0.0), ("c", None, None)}


def test_join_group_stats_filters_before_joining(rows):
    stats = rel.key_stats(rows, "k", "v")
    out = rel.join_group_stats(rows.where(F.col("g") == 2), stats, "k", F.col("total") > 1)
    assert [(r.k, r.total) for r in out.collect()] == [("a", 40)]


def test_watch_joins_meet_each_key_once_per_file(spark, tmp_path):
    lines = [(i, f"t\t10.0.0.{i % 2}\t/a\t1") for i in range(6)]
    keys = [("10.0.0.1", "a")] * 5 + [("10.0.0.1", "b"), ("10.0.0.3", "a"), ("", "a")]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{tmp_path}/traffic_lines.parquet")
    spark.createDataFrame(keys, "key string, src_file string").write.parquet(f"{tmp_path}/watch_keys.parquet")
    met = sorted(map(tuple, traffic._watch_keys(spark, str(tmp_path)).collect()))
    assert met == [("10.0.0.1", "a", 5), ("10.0.0.1", "b", 1), ("10.0.0.3", "a", 1)]
    pairs = sorted((i, "10.0.0.1", f) for i in (1, 3, 5) for f in "aaaaab")
    for job in (traffic.watched_traffic_join, traffic.bucketed_watch_join):
        assert sorted(map(tuple, job(spark, str(tmp_path)).collect())) == pairs
    plan = traffic.watched_traffic_join(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [line_id" in plan
