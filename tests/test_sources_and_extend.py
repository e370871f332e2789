"""Text and key-file inputs, text sinks, file statistics and extension points."""

from __future__ import annotations

import gzip
import os

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from batchlens.operators.extend import conform, map_partitions, reduce_groups, register_scalar, sql_over
from batchlens.operators.files import suffix_report, underfilled_blocks
from batchlens.operators.text import word_count
from batchlens.sources.files import file_inventory
from batchlens.sources.sinks import preview, write_formatted, write_kv_text, write_text_rows
from batchlens.sources.text import read_delimited, read_key_files, read_kv_text, read_lines, read_tree


def write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if compress else data)


def test_kv_text_round_trip_and_rerun_replaces(spark, tmp_dir):
    df = spark.createDataFrame([("a,b", 3), ("", 2), (" x", 1), ("计算", 5), ("cr\r", 4), ("ls\u2028", 6)],
                               "word string, n long")
    out = os.path.join(tmp_dir, "kv")
    write_kv_text(df, "word", "n", out, files=2)
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            keys = [ln.rsplit("\t", 1)[0] for ln in open(os.path.join(out, name), encoding="utf-8", newline="").read().split("\n") if ln]
            assert keys == sorted(keys)
    back = read_kv_text(spark, os.path.join(out, "part-*"), key="word", value="n")
    assert sorted(back.collect()) == sorted(df.collect())
    write_kv_text(df.limit(1), "word", "n", out, mode="overwrite")
    assert read_kv_text(spark, os.path.join(out, "part-*")).count() == 1


def test_key_files_mix_plain_and_gzip(spark, tmp_dir):
    write(os.path.join(tmp_dir, "keys", "a.txt"), "k1\nk2\n")
    write(os.path.join(tmp_dir, "keys", "b.txt.gz"), "k2\nk3 \n", compress=True)
    keys = read_key_files(spark, os.path.join(tmp_dir, "keys"))
    assert sorted(r.key for r in keys.collect()) == ["k1", "k2", "k2", "k3 "]
    assert {os.path.basename(r.src_file) for r in keys.collect()} == {"a.txt", "b.txt.gz"}


def test_tree_reads_every_depth(spark, tmp_dir):
    write(os.path.join(tmp_dir, "t", "x.txt"), "a,b\n")
    write(os.path.join(tmp_dir, "t", "d", "e", "y.txt"), "b\r,c\n")
    lines = read_tree(spark, os.path.join(tmp_dir, "t"))
    assert dict(word_count(lines).collect()) == {"a": 1, "b": 1, "b\r": 1, "c": 1}
    assert read_lines(spark, os.path.join(tmp_dir, "t", "x.txt")).count() == 1


def test_delimited_typed_read(spark):
    schema = StructType([StructField("empno", LongType()), StructField("ename", StringType()),
                         StructField("hired", DateType()), StructField("sal", DecimalType(10, 2)),
                         StructField("dept", IntegerType())])
    lines = spark.createDataFrame([("1 A 2001-2-3 10.50 20 extra",), ("2 null 2001-12-31 null 30",)], "line string")
    got = read_delimited(lines, schema, " ", null_text="null", date_pattern="yyyy-M-d").orderBy("empno").collect()
    assert got[0].hired.isoformat() == "2001-02-03" and str(got[0].sal) == "10.50"
    assert got[1].ename is None and got[1].sal is None
    bad = spark.createDataFrame([("x A 2001-2-3 1 2",)], "line string")
    with pytest.raises(Exception, match="not a number"):
        read_delimited(bad, schema, " ").collect()


def test_delimited_files_with_trimmed_fields(spark, tmp_dir):
    from batchlens.sources.text import read_delimited_text

    write(os.path.join(tmp_dir, "stu", "a.txt"), "12 \tann\t 19\n13\tbob\t20 \n")
    schema = StructType([StructField("grade", IntegerType()), StructField("name", StringType()),
                         StructField("age", IntegerType())])
    got = read_delimited_text(spark, os.path.join(tmp_dir, "stu"), schema, "\t", trim=True).orderBy("grade").collect()
    assert [tuple(r) for r in got] == [(12, "ann", 19), (13, "bob", 20)]


def test_text_rows_write_null_as_empty(spark, tmp_dir):
    df = spark.createDataFrame([("1", None, " 9.50 "), ("2", "b", "")], "id string, name string, salary string")
    out = write_text_rows(df, os.path.join(tmp_dir, "rows"))
    assert sorted(r.value for r in read_lines(spark, out).collect()) == ["1,, 9.50 ", "2,b,"]


def test_formatted_lines(spark, tmp_dir):
    df = spark.createDataFrame([("192.0.2.1", 100)], "ip string, traffic long")
    out = write_formatted(df, "IP:%s Traffic:%d", ["ip", "traffic"], os.path.join(tmp_dir, "f"))
    assert [r.value for r in read_lines(spark, out).collect()] == ["IP:192.0.2.1 Traffic:100"]


def test_preview_is_ordered_limit(spark):
    assert [r.id for r in preview(spark.range(100).repartition(5), 3, [F.desc("id")]).collect()] == [99, 98, 97]


def test_file_statistics(spark):
    listing = spark.createDataFrame([("/d/a.sh", 300, 128, False), ("/d/b.txt", 256, 128, False),
                                     ("/d/crash", 10, 128, False), ("/d/empty.log", 0, 128, False),
                                     ("/d/x.shx", 5, 128, False), ("/d/dir.sh", 0, 128, True)],
                                    "path string, length long, block_size long, is_dir boolean")
    stats = underfilled_blocks(listing).first()
    assert (stats.underfilled, stats.blocks) == (3, 7) and stats.ratio == pytest.approx(3 / 7)
    report = sorted(tuple(r) for r in suffix_report(listing, "sh").collect())
    assert report == [("/d/a.sh", 2), ("/d/crash", 2)]
    none = underfilled_blocks(listing.where(F.col("length") == 0)).first()
    assert none.blocks == 0 and none.ratio is None


def test_file_inventory_lists_without_reading_bodies(spark, tmp_dir):
    write(os.path.join(tmp_dir, "fs", "a.sh"), "x" * 300)
    write(os.path.join(tmp_dir, "fs", "sub", "b.txt"), "y" * 256)
    write(os.path.join(tmp_dir, "fs", "sub", "_SUCCESS"), "")
    inv = file_inventory(spark, os.path.join(tmp_dir, "fs"), 128)
    assert sorted(r.length for r in inv.collect()) == [0, 256, 300]
    assert "content" not in inv.columns
    assert underfilled_blocks(inv).first().blocks == 5


def test_map_partitions_runs_setup_and_cleanup_per_task(spark):
    df = spark.range(1, 11, 1, 3).select(F.col("id").cast("double").alias("x"))

    def double(batch, state):
        return pa.RecordBatch.from_arrays([pc.multiply(batch.column("x"), state)], names=["y"])

    out = map_partitions(df, double, "y double", setup=lambda: 2.0, cleanup=lambda s: None)
    assert sorted(r.y for r in out.collect()) == [2.0 * i for i in range(1, 11)]


def test_named_sql_function_and_views(spark):
    register_scalar(spark, "tag_person", "concat('Name:', coalesce(name, 'null'))", "STRING", "name STRING")
    people = spark.createDataFrame([("a",), (None,), ("张",)], "name string")
    got = sql_over(spark, "SELECT tag_person(name) AS t FROM person_view", {"person_view": people})
    assert sorted(r.t for r in got.collect()) == ["Name:a", "Name:null", "Name:张"]
    register_scalar(spark, "py_len", len, "int")
    assert spark.sql("SELECT py_len('abc') AS n").first().n == 3
    assert spark.sql("SELECT py_len(CAST(NULL AS STRING)) AS n").first().n is None


def test_reduce_groups_and_conform(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5)], "k string, v long")
    out = reduce_groups(df, ["k"], lambda pdf: pdf.assign(v=pdf.v.max()).head(1), "k string, v long")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 3), ("b", 5)]
    rows = conform(spark, [(1, "a")], "id int, name string")
    assert rows.schema.simpleString() == "struct<id:int,name:string>"
    assert conform(spark, rows, "name string, id long").schema.simpleString() == "struct<name:string,id:bigint>"


def test_sql_over_views_with_subqueries_and_aliases(spark):
    from batchlens.operators.relational import count_groups_having

    scores = spark.createDataFrame([("s1", 12, 60), ("s1", 12, 95), ("s2", 12, 50), ("s3", 13, 151)],
                                   "name string, grade int, score int")
    query = """SELECT count(*) AS n FROM (
                 SELECT t.name, sum(t.score) AS total FROM score_sheet t WHERE t.grade = 12 GROUP BY t.name
               ) per_student WHERE per_student.total > 150"""
    via_sql = sql_over(spark, query, {"score_sheet": scores}).first().n
    via_frames = count_groups_having(scores, "name", "score", 150, where=F.col("grade") == 12).first().n
    assert via_sql == via_frames == 1


def test_conform_accepts_rdds_of_tuples_and_rows(spark):
    rdd = spark.sparkContext.parallelize([(1, "ann", 19), (2, "bob", 20)], 2)
    people = conform(spark, rdd, "id int, name string, age int")
    assert people.schema.simpleString() == "struct<id:int,name:string,age:int>"
    back = conform(spark, people.rdd, people.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "ann", 19), (2, "bob", 20)]
