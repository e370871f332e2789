"""Sessions, hierarchies, file trees and replaced outputs on hand-made rows, with one key that holds most of them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchlens.operators import hierarchy
from batchlens.operators.hierarchy import places
from batchlens.operators.streaks import retention
from batchlens.plans import logins, scores, staff, traffic, words
from batchlens.sources.trees import list_tree, read_written_tree, write_tree


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def traffic_table(spark, folder, lines):
    table(spark, folder, "traffic_lines", [(i, "f", i, x) for i, x in enumerate(lines)],
          "line_id long, src_file string, line_no long, line string")


def test_sessions_end_after_thirty_idle_minutes(spark, tmp_dir):
    traffic_table(spark, tmp_dir, [
        "2026-06-01 23:50:00\ta\tu\t5", "2026-06-02 00:20:00\ta\tu\t ", "2026-06-02 00:50:01\ta\tu\t7",
        "2026-06-02 00:50:01\ta\tu\t7", "2026-06-01 23:50:00\tb\tu\t1", "2026-02-30 00:00:00\ta\tu\t9",
        "2026-06-02 00:00\ta\tu\t9", "short", "1969-12-31 23:59:59\tc\tu\t2", "1970-01-01 00:00:00\tc\tu\t2"])
    got = sorted(map(tuple, traffic.traffic_sessions(spark, tmp_dir).collect()))
    assert got == [("a", "2026-06-01 23:50:00", "2026-06-02 00:20:00", 2, 5),
                   ("a", "2026-06-02 00:50:01", "2026-06-02 00:50:01", 2, 14),
                   ("b", "2026-06-01 23:50:00", "2026-06-01 23:50:00", 1, 1),
                   ("c", "1969-12-31 23:59:59", "1970-01-01 00:00:00", 2, 4)]


def test_a_busy_address_is_one_row_per_slot_before_the_window(spark, tmp_dir):
    day = [f"2026-06-01 {h:02d}:{m:02d}:{s:02d}\thot\tu\t1" for h in range(3) for m in range(60) for s in range(60)]
    traffic_table(spark, tmp_dir, day + ["2026-06-01 00:00:00\tcold\tu\t1"])
    got = traffic.traffic_sessions(spark, tmp_dir)
    assert sorted(map(tuple, got.collect()))[1] == ("hot", "2026-06-01 00:00:00", "2026-06-01 02:59:59", 10800, 10800)


def test_archive_replaces_earlier_rows_and_keeps_every_reject(spark, tmp_dir):
    same = "2026-06-01 10:00:00\ta\tu\t5"
    traffic_table(spark, tmp_dir, [same, "bad", same, "bad", "2026-05-31 10:00:00\ta\tu\t5", "noon\ta\tu\t5"])
    for _ in range(2):
        traffic.traffic_archive(spark, tmp_dir)
    assert sorted((r.line_id, str(r.day)) for r in spark.table("traffic_archive").collect()) == [
        (0, "2026-06-01"), (4, "2026-05-31")]
    assert sorted(map(tuple, spark.table("traffic_archive_rejects").collect())) == [
        (1, "short"), (3, "short"), (5, "bad_time")]
    days = spark.table("traffic_archive").where("day = '2026-05-31'")
    assert "PartitionFilters: [isnotnull(day" in days._jdf.queryExecution().toString()


def test_a_rerun_leaves_one_current_word_count(spark, tmp_dir):
    schema = "src_file string, line_no long, value string"
    for value in ("a,b", "a,a,c"):
        table(spark, tmp_dir, "word_lines", [("f", 1, value)], schema)
        words.word_count(spark, tmp_dir)
    assert sorted(r.value for r in spark.table("word_count_text").collect()) == ["a\t2", "c\t1"]


def tree_by_hand(parents):
    """Walks every chain upwards; a dict from member to parent."""
    chains = {}
    for member in parents:
        seen, at = [], parents[member]
        while at in parents and at not in seen:
            seen.append(at)
            at = parents[at]
        chains[member] = (seen, at in parents)
    return sorted((m, None if endless else len(up), None if endless else (up or [m])[-1],
                   sum(p == m for p in parents.values()), sum(m in c for o, (c, _) in chains.items() if o != m))
                  for m, (up, endless) in chains.items())


@pytest.mark.parametrize("parents", [
    {1: None, 2: 1, 3: 1, 4: 3, 5: 99, 6: 5},
    {i: 0 for i in range(1, 60)} | {0: None, 60: 59},
    {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 6, 7: 6, 8: None, 9: 8, 10: 11, 11: 10},
], ids=["tree", "one busy manager", "circles"])
def test_places_equal_a_walk_up_every_chain(spark, parents):
    edges = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert sorted(map(tuple, places(edges).collect())) == tree_by_hand(parents)


def test_a_long_chain_takes_few_passes(spark, monkeypatch):
    parents = {i: i - 1 if i else None for i in range(300)}
    edges = spark.createDataFrame(list(parents.items()), "id long, parent long").coalesce(1)
    kind, real, passes = type(edges), type(edges).checkpoint, []
    monkeypatch.setattr(kind, "checkpoint", lambda self, **kw: passes.append(1) or real(self, **kw))
    assert sorted(map(tuple, hierarchy.places(edges).collect())) == [(i, i, 0, int(i < 299), 299 - i) for i in range(300)]
    assert len(passes) <= 12


def test_two_records_of_one_employee_fail(spark, tmp_dir):
    line = "7 Ann clerk null 2001-1-2 10.00 null 20"
    table(spark, tmp_dir, "staff_lines", [(line,), (line,), (line + " extra",)], "line string")
    assert list(map(tuple, staff.staff_reporting_lines(spark, tmp_dir).collect())) == [(7, 0, 7, 0, 0)]
    table(spark, tmp_dir, "staff_lines", [(line,), (line.replace("Ann", "Bea"),)], "line string")
    with pytest.raises(Exception, match="different records of employee 7"):
        staff.staff_reporting_lines(spark, tmp_dir).collect()


ODD_NAMES = ["a.txt", "_x/.y/b c+d%20.txt", "deep/er/~/z.gz", "漢字/k=v", "a~.gz", "plain~"]


def test_written_trees_read_back_and_list_completely(spark, tmp_dir):
    rows = [(name, i, line) for name in ODD_NAMES for i, line in enumerate(["", " two ", "x,y\r", "漢"])]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, value string").repartition(3)
    root = write_tree(lines, f"{tmp_dir}/some/tree", "src_file", ["line_no"], gzip=F.length("src_file") > 10,
                      plain_names=False)
    assert sorted(map(tuple, read_written_tree(spark, root).collect())) == sorted((v, n) for n, _, v in rows)
    packed = [f for d, _, names in os.walk(root) for f in names if f.endswith(".gz")]
    assert len(packed) == 3
    plain = write_tree(lines.where("src_file = 'a.txt'"), f"{tmp_dir}/plain", "src_file", ["line_no"])
    with open(f"{plain}/a.txt", "rb") as f:
        assert f.read() == "\n two \nx,y\r\n漢\n".encode()
    os.makedirs(f"{plain}/_hidden/empty")
    for name in ("_hidden/.done", "_SUCCESS", ".a.txt.crc", ".alone.crc"):
        open(f"{plain}/{name}", "w").close()
    assert sorted((r.path, r.length) for r in list_tree(spark, plain).collect()) == [
        (".alone.crc", 0), ("_SUCCESS", 0), ("_hidden/.done", 0), ("a.txt", 16)]


def test_key_files_count_each_key_in_every_file(spark, tmp_dir):
    traffic_table(spark, tmp_dir, ["2026-06-01 10:00:00\t1.1.1.1\tu\t5", "2026-06-01 10:00:00\t1.1.1.1\tu\t6", "x\t2.2.2.2\tu\t "])
    table(spark, tmp_dir, "watch_keys", [("1.1.1.1", "k/a"), ("1.1.1.1", "k/a"), ("1.1.1.1", "k/b.gz"), ("2.2.2.2", "k/b.gz"),
                                         ("1.1.1.1 ", "k/b.gz"), ("", "k/c"), ("", "k/b.gz")], "key string, src_file string")
    assert sorted(map(tuple, traffic.watch_file_hits(spark, tmp_dir).collect())) == [
        ("k/a", 1, 1, 11), ("k/b.gz", 3, 2, 11), ("k/c", 0, 0, 0)]


def test_retention_and_places_by_hand(spark, tmp_dir):
    table(spark, tmp_dir, "logins", [("a", "20231231"), ("a", "20240101"), ("b", "20231225"), ("b", "20240115"), ("b", "x")],
          "name string, day string")
    got = sorted((str(r.cohort), r.week_no, r.users, r.cohort_size, r.share)
                 for r in logins.login_retention(spark, tmp_dir).collect())
    assert got == [("2023-12-25", 0, 2, 2, 1.0), ("2023-12-25", 1, 1, 2, 0.5), ("2023-12-25", 3, 1, 2, 0.5)]
    assert retention(spark.createDataFrame([], "name string, date date")).collect() == []
    rows = [(12, "a", 9, "m", "math", 50), (12, "a", 9, "m", "math", 10), (12, "b", 9, "m", "english", 60),
            (12, "c", 9, "m", "chinese", 5), (12, "d", 9, "m", "math", None), (13, "a", 9, "m", "math", 1)]
    table(spark, tmp_dir, "exam_scores", rows,
          "grade int, name string, age int, gender string, course string, score int")
    assert sorted(map(tuple, scores.class_score_sheet(spark, tmp_dir).collect())) == [
        (12, "a", None, 60, None, 60, 1), (12, "b", None, None, 60, 60, 1), (12, "c", 5, None, None, 5, 3),
        (12, "d", None, None, None, None, 4), (13, "a", None, 1, None, 1, 1)]
