"""Top-n, sorts, first/last, positions, zips, batches and samples."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from batchlens.operators.positional import (
    flat_map,
    line_batches,
    map_elements,
    partition_arrays,
    sample_rows,
    with_index,
    with_partition_id,
    zip_rows,
)
from batchlens.operators.ranking import first_last, secondary_sort, top_n, top_n_distinct, top_n_per_group


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def things(spark):
    return spark.createDataFrame([("pear", 12), ("fig", 40), ("kiwi", 40), ("plum", 7), ("lime", 31)],
                                 "thing string, num int")


def test_top_n_counts_ties_separately(things):
    got = top_n(things, [F.desc("num"), F.asc("thing")], 3).orderBy("rank").collect()
    assert [(r.rank, r.num) for r in got] == [(1, 40), (2, 40), (3, 31)]


def test_top_n_distinct_keeps_one_row_per_score(things):
    got = top_n_distinct(things, "num", ["thing"], 3).orderBy("rank").collect()
    assert [(r.thing, r.num) for r in got] == [("kiwi", 40), ("lime", 31), ("pear", 12)]


def test_grouped_top_n_and_plan(spark):
    rows = [(3, 9.5, 1), (3, 9.5, 2), (3, 14.25, 3), (3, 2.0, 4), (8, 71.0, 5), (20, 5.5, 6), (20, 6.0, 7),
            (20, 6.0, 8), (20, 6.0, 9)]
    df = spark.createDataFrame(rows, "id int, price double, offer_id int")
    top = top_n_per_group(df, ["id"], [F.desc("price"), F.asc("offer_id")], 2)
    got = sorted((r.id, r.rank, r.price, r.offer_id) for r in top.collect())
    assert got == [(3, 1, 14.25, 3), (3, 2, 9.5, 1), (8, 1, 71.0, 5), (20, 1, 6.0, 7), (20, 2, 6.0, 8)]
    assert "WindowGroupLimit" in plan_text(top)


def test_first_last_is_one_row_per_key_in_given_order(spark):
    rows = [("n1", "y", 1), ("n1", "x", 2), ("n1", "z", 3), ("n2", "q", 2), ("n2", "p", 1)]
    df = spark.createDataFrame(rows, "name string, course string, seq int")
    got = sorted(tuple(r) for r in first_last(df, ["name"], "course", ["seq"]).collect())
    assert got == [("n1", "y", "z"), ("n2", "p", "q")]


def test_secondary_sort_clusters_keys(spark):
    df = spark.createDataFrame([(i % 3, float(i)) for i in range(30)], "id int, price double")
    out = with_partition_id(secondary_sort(df, ["id"], [F.desc("price")], 4), "pid")
    parts = {}
    for r in out.collect():
        parts.setdefault(r.id, set()).add(r.pid)
    assert all(len(p) == 1 for p in parts.values())


def brute_force_index(df, order):
    return {r[0]: r[1] for r in df.select(df.columns[0], (F.row_number().over(Window.orderBy(*order)) - 1)).collect()}


def test_with_index_is_gap_free_and_matches_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k")).distinct()
    got = {r.k: r.idx for r in with_index(df, ["k"], partitions=5).collect()}
    assert got == brute_force_index(df, ["k"])
    assert sorted(got.values()) == list(range(df.count()))


def test_grouped_positions_with_a_hot_group_spanning_partitions(spark):
    rows = [("hot", i) for i in range(0, 3000, 2)] + [(f"g{i % 7}", i) for i in range(200)] + [(None, 5), (None, 1)]
    df = spark.createDataFrame(rows, "g string, n long")
    got = {(r.g, r.n): r.idx for r in with_index(df, ["n"], group_by=["g"], partitions=6).collect()}
    want = {(r.g, r.n): r.i for r in df.select("g", "n", (F.row_number().over(
        Window.partitionBy("g").orderBy("n")) - 1).alias("i")).collect()}
    assert got == want


def test_line_batches_of_three(spark):
    rows = [("f1", n) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9)] + [("f2", n) for n in (10, 30, 20, 40)]
    got = {(r.src_file, r.line_no): r.batch_no for r in
           line_batches(spark.createDataFrame(rows, "src_file string, line_no long"), "src_file", "line_no").collect()}
    assert [got[("f1", n)] for n in range(1, 10)] == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert [got[("f2", n)] for n in (10, 20, 30, 40)] == [0, 0, 0, 1]


def test_zip_rows_pairs_positions_and_fails_on_unequal_length(spark):
    left = spark.createDataFrame([("x", 5), ("y", 6), ("z", 9)], "name string, lo int")
    right = spark.createDataFrame([(22, 8), (4, 1), (57, 3)], "age int, ro int")
    got = sorted((r.idx, r.name, r.age) for r in zip_rows(left, right, ["lo"], ["ro"]).collect())
    assert got == [(0, "x", 4), (1, "y", 57), (2, "z", 22)]
    with pytest.raises(Exception, match="differ in length"):
        zip_rows(left, right.where("ro > 1"), ["lo"], ["ro"]).select("name").limit(1)


def test_keyed_sample_is_repeatable_across_layouts(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "line_id")
    a = {r.line_id for r in sample_rows(df, 0.2, 7, key="line_id").collect()}
    b = {r.line_id for r in sample_rows(df.repartition(13), 0.2, 7, key="line_id").collect()}
    assert a == b
    n = 20000
    assert abs(len(a) - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_partition_arrays_hold_each_partition(spark):
    df = spark.range(-7, 14, 3, 2).withColumnRenamed("id", "v")
    parts = {r["values"][0]: r["values"] for r in partition_arrays(df, "v", ["v"]).collect()}
    assert sorted(v for part in parts.values() for v in part) == [-7, -4, -1, 2, 5, 8, 11]
    assert len(parts) == 2 and all(part == sorted(part) for part in parts.values())


def test_lists_are_mapped_inside_and_flattened(spark):
    df = spark.createDataFrame([("x", [40, -3]), ("y", [7]), ("z", None), ("w", [])], "k string, xs array<int>")
    mapped = dict(map_elements(df, "xs", lambda x: x - 1).select("k", "xs").collect())
    assert mapped == {"x": [39, -4], "y": [6], "z": None, "w": []}
    flat = flat_map(df, "xs", lambda x: x - 1, keep=["k"])
    assert sorted(map(tuple, flat.select("k", "value").collect())) == [("x", -4), ("x", 39), ("y", 6)]
