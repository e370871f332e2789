"""Salting, bucketed joins, Bloom filters and cell tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchlens.functions.binary import int_key4
from batchlens.operators.bloom import bloom_build, bloom_join, bloom_parameters, bloom_probe
from batchlens.operators.cells import (
    bulk_load,
    cell_table_exists,
    create_cell_table,
    drop_cell_table,
    get_cells,
    headcount_by_cell,
    put_cells,
    rows_to_cells,
    save_cells,
    scan_cells,
    text_cells,
)
from batchlens.operators.skew import copartitioned_join, partition_by_key, salted_count
from batchlens.operators.positional import with_partition_id
from batchlens.sources.text import split_to_text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_count_equals_plain_count_with_hot_key(spark):
    df = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 97).cast("string")).alias("k"), F.col("id").alias("row_id"))
    salted = dict(salted_count(df, ["k"], 3, salt_from=["row_id"]).collect())
    plain = dict(df.groupBy("k").count().collect())
    assert salted == plain and salted["hot"] == 10000


def test_partition_by_key_law(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("k"), "id")
    out = with_partition_id(partition_by_key(df, 8, "k"), "part").collect()
    parts = {}
    for r in out:
        parts.setdefault(r.k, set()).add(r.part)
    assert len(out) == 2000 and all(len(p) == 1 for p in parts.values())


@pytest.fixture
def users_cities(spark):
    users = spark.createDataFrame([(i % 10, f"u{i}") for i in range(1, 50)], "city_id int, user string")
    cities = spark.createDataFrame([(0, "c0"), (0, "c0b")] + [(i, f"c{i}") for i in range(1, 9)], "cid int, city string")
    return users, cities


def test_copartitioned_join_moves_no_data(spark, users_cities, tmp_dir):
    users, cities = users_cities
    joined = copartitioned_join(spark, users, cities, "city_id", "cid", 3, os.path.join(tmp_dir, "b"))
    assert joined.count() == 48
    plan = plan_text(joined)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    plain = users.join(cities, users.city_id == cities.cid)
    assert sorted(joined.collect()) == sorted(plain.collect())


def test_salted_bucketed_join_spreads_hot_key_without_exchange(spark, tmp_dir):
    big = spark.range(0, 6000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 50).cast("string")).alias("ip"), F.col("id").alias("line_id"))
    keys = spark.createDataFrame([("hot", "f1"), ("hot", "f2"), ("7", "f1"), ("none", "f3")], "key string, key_file string")
    joined = copartitioned_join(spark, big.repartition(5), keys, "ip", "key", 16, os.path.join(tmp_dir, "s"),
                                spread_by=["line_id"])
    for side in ("left", "right"):
        assert len([f for f in os.listdir(os.path.join(tmp_dir, "s", side)) if f.endswith(".parquet")]) <= 16
    assert "Exchange" not in plan_text(joined)
    plain = big.join(keys, big.ip == keys.key)
    assert sorted(joined.collect()) == sorted(plain.collect())
    hot_buckets = (spark.read.parquet(os.path.join(tmp_dir, "s", "left")).where("ip = 'hot'")
                   .select(F.input_file_name()).distinct().count())
    assert hot_buckets > 1


def test_bloom_parameters():
    assert bloom_parameters(10, 0.01) == (95, 7)
    assert bloom_parameters(0, 0.01) == (0, 0)


def test_bloom_has_no_false_negatives_and_few_false_positives(spark, tmp_dir):
    keys = spark.range(0, 2000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    keys = keys.union(spark.createDataFrame([("",), ("k5",), ("k7 ",)], "key string"))
    bf = bloom_build(keys, "key", 0.01, out=os.path.join(tmp_dir, "bf"))
    assert bf.n == 2001
    probe = spark.range(0, 20000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    passed = {r.key for r in bloom_probe(probe, "key", bf).collect()}
    assert {f"k{i}" for i in range(2000)} <= passed
    false_pos = len(passed) - 2000
    assert false_pos <= 0.02 * 18000
    assert "Exchange" not in plan_text(bloom_probe(probe, "key", bf)).split("Subquery")[0]


def test_large_key_lists_use_several_filters_and_no_shuffle(spark):
    keys = spark.range(0, 2000).select(F.concat(F.lit("k"), "id").alias("key"))
    bf = bloom_build(keys, "key", 0.01, max_bits=4096)
    assert bf.parts == 5 and (bf.m, bf.k) == bloom_parameters(2000, 0.01)
    probe = spark.range(0, 20000).select(F.concat(F.lit("k"), "id").alias("key"))
    passed = [r.key for r in bloom_probe(probe, "key", bf).collect()]
    assert len(passed) == len(set(passed)) and {f"k{i}" for i in range(2000)} <= set(passed)
    assert len(passed) - 2000 <= 0.02 * 18000
    assert "Exchange" not in plan_text(bloom_probe(probe, "key", bf)).split("Subquery")[0]


def test_bloom_join_is_exact(spark, users_cities, tmp_dir):
    users, cities = users_cities
    keyed = cities.select(F.col("cid").cast("string").alias("key"))
    bf = bloom_build(keyed, "key", 0.01)
    big = users.select(F.col("city_id").cast("string").alias("cid_s"), "user")
    semi = bloom_join(big, bf.keys, "cid_s", "key", bf, how="left_semi")
    assert semi.count() == 44


def test_null_keys_never_pass(spark):
    bf = bloom_build(spark.createDataFrame([("a",), ("b",)], "key string"), "key")
    probe = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.k for r in bloom_probe(probe, "k", bf).collect()] == ["a"]


def test_empty_key_set_passes_nothing(spark):
    bf = bloom_build(spark.createDataFrame([("",)], "key string"), "key")
    assert bf.n == 0 and bloom_probe(spark.createDataFrame([("a",)], "k string"), "k", bf).count() == 0


STAFF = [
    # Made-up employee lines in the space-separated layout.
    "11 IRIS nurse 15 2003-7-9 2100.50 null 4",
    "12 OMAR driver 15 2011-03-18 1875.25 60.00 4",
    "13 LENA analyst 15 2019-10-2 3300.00 null 7",
    "13 LENA analyst 15 2019-10-2 3300.00 null 7",
    "14 PAVEL cook 12 2008-1-30 1540.75 25.50 9",
    "15 RUTH director null 1998-5-21 6420.00 null 7",
]
FIELDS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]


def test_text_cells_keep_null_text_and_drop_sql_null(spark):
    text = split_to_text(spark.createDataFrame([(s,) for s in STAFF], "line string"), FIELDS, " ")
    cells = text_cells(text.distinct(), "empno", "info", FIELDS)
    assert cells.count() == 5 * 8
    typed_nulls = text.select(*[F.when(F.col(c) == "null", None).otherwise(F.col(c)).alias(c) for c in FIELDS])
    assert text_cells(typed_nulls.distinct(), "empno", "info", FIELDS).count() == 5 * 8 - 1 - 3
    counts = dict(headcount_by_cell(cells, "info", "deptno").collect())
    assert counts == {"4": 2, "7": 2, "9": 1}


def test_put_keeps_other_cells_and_is_idempotent(spark):
    base = rows_to_cells(spark.createDataFrame([("r1", "ann", "30"), ("r2", "bob", "40")], "k string, name string, age string"),
                         F.encode("k", "UTF-8"), {"info": ["name", "age"]})
    puts = spark.createDataFrame([
        (1, bytearray(b"r1"), "info", "name", bytearray(b"amy"), "2026-06-01 00:00:00"),
        (2, bytearray(b"r1"), "info", "name", bytearray(b"ada"), "2026-06-02 00:00:00"),
        (3, bytearray(b"r1"), "info", "name", None, "2026-06-03 00:00:00"),
        (4, bytearray(b"r3"), "extra", "note", bytearray(b"vip"), "2026-06-01 00:00:00"),
    ], "put_id long, row_key binary, family string, qualifier string, value binary, put_ts string").withColumn(
        "put_ts", F.to_timestamp("put_ts"))
    once = put_cells(base, puts)
    twice = put_cells(once, puts)
    decoded = {(bytes(r.row_key), r.family, r.qualifier): bytes(r.value) for r in once.collect()}
    assert decoded[(b"r1", "info", "name")] == b"ada" and decoded[(b"r1", "info", "age")] == b"30"
    assert decoded[(b"r3", "extra", "note")] == b"vip" and len(decoded) == 5
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_int_key_and_bulk_load_order(spark, tmp_dir):
    assert bytes(spark.range(1).select(int_key4(F.lit(258))).first()[0]).hex() == "00000102"
    members = spark.range(0, 300).select(F.col("id").cast("int").alias("id"),
                                         F.concat(F.lit("m"), F.col("id").cast("string")).alias("name"))
    rows = members.withColumn("id", F.col("id").cast("string"))
    rows = rows.union(rows.limit(5))
    out = bulk_load(rows, int_key4(F.col("id").cast("int")), {"o1": ["name", "id"]},
                    os.path.join(tmp_dir, "cells"), partitions=4)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    stored = []
    for f in files:
        stored += [(bytes(r.row_key), r.family, r.qualifier) for r in spark.read.parquet(os.path.join(out, f)).collect()]
    assert len(stored) == 600 and stored == sorted(stored)
    scanned = {bytes(r.row_key).hex(): r.cells for r in scan_cells(spark.read.parquet(out)).collect()}
    assert scanned["00000102"] == {"o1:id": "258", "o1:name": "m258"}
    names = get_cells(spark.read.parquet(out), "o1", "name",
                      spark.createDataFrame([(bytearray(b"\x00\x00\x01\x02"),), (bytearray(b"\xff\xff\xff\xff"),)],
                                            "row_key binary"))
    assert [bytes(r.value) for r in names.collect()] == [b"m258"]


def test_cell_table_object(spark, tmp_dir):
    from batchlens.operators.cells import CellTable

    table = CellTable(spark, "stu_cells", ["info"], os.path.join(tmp_dir, "stu")).create()
    assert table.exists()
    table.save(rows_to_cells(spark.createDataFrame([("s1", "ann", "19")], "k string, name string, age string"),
                             F.encode("k", "UTF-8"), {"info": ["name", "age"]}))
    assert table.read().count() == 2
    table.drop()
    assert not table.exists()


def test_cell_table_lifecycle(spark, tmp_dir):
    with pytest.raises(ValueError):
        create_cell_table(spark, "no_families", [], os.path.join(tmp_dir, "t0"))
    name = create_cell_table(spark, "people_cells", ["info"], os.path.join(tmp_dir, "t1"), namespace="cellspace")
    assert create_cell_table(spark, "people_cells", ["info"], os.path.join(tmp_dir, "t1"), namespace="cellspace") == name
    assert cell_table_exists(spark, name)
    cells = rows_to_cells(spark.createDataFrame([("r1", "ann")], "k string, name string"),
                          F.encode("k", "UTF-8"), {"info": ["name"]})
    save_cells(spark, cells, name)
    assert spark.table(name).count() == 1
    bad = rows_to_cells(spark.createDataFrame([("r2", "x")], "k string, note string"),
                        F.encode("k", "UTF-8"), {"other": ["note"]})
    with pytest.raises(Exception, match="family not in table"):
        save_cells(spark, bad, name)
    drop_cell_table(spark, name)
    drop_cell_table(spark, name)
    assert not cell_table_exists(spark, name)
