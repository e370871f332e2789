"""Token splitting, word counts and log parsing on small invented inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.functions.text import split_fields
from batchlens.operators.logs import (
    parse_access_log,
    parse_traffic_log,
    repaired_traffic,
    traffic_by_ip,
    traffic_by_subscriber,
    traffic_rejects,
    valid_traffic,
)
from batchlens.operators.text import lines_below, map_reduce_lines, tokenize, vocabulary, word_count, word_count_folded


def lines_df(spark, values, col="value"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_split_drops_trailing_empty_fields_only(spark):
    df = lines_df(spark, ["a,,b,,", ",,", "", ",a", "x,\n", None])
    got = [r[0] for r in df.select(split_fields("value", ",")).collect()]
    assert got == [["a", "", "b"], [], [""], ["", "a"], ["x", "\n"], None]


def test_split_quotes_regex_characters(spark):
    df = lines_df(spark, ["a|b||", "a.b"])
    assert [r[0] for r in df.select(split_fields("value", "|")).collect()] == [["a", "b"], ["a.b"]]


def test_word_count_basic_block(spark):
    df = lines_df(spark, ["a,a,a,b", "c,c", "d"])
    assert sorted(word_count(df).collect()) == [("a", 3), ("b", 1), ("c", 2), ("d", 1)]
    assert sorted(r[0] for r in vocabulary(df).collect()) == ["a", "b", "c", "d"]


def test_word_count_keeps_case_spaces_and_empty_tokens(spark):
    df = lines_df(spark, ["hadoop,Hadoop, spark", "a,,b,,", ",,", "", "计算,计算"])
    got = dict(word_count(df).collect())
    assert got == {"hadoop": 1, "Hadoop": 1, " spark": 1, "a": 1, "": 2, "b": 1, "计算": 2}
    assert sum(got.values()) == tokenize(df, pos=None).count()


def test_folded_count_merges_case(spark):
    df = lines_df(spark, ["Hadoop,hadoop,HADOOP", "Spark"])
    assert sorted(word_count_folded(df).collect()) == [("hadoop", 3), ("spark", 1)]


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("f", 1, ",x,y,"), ("f", 2, "")], "src_file string, line_no long, value string")
    got = tokenize(df, keep=["src_file", "line_no"]).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.token) for r in got] == [(1, 1, ""), (1, 2, "x"), (1, 3, "y"), (2, 1, "")]


def test_line_mapper_is_chosen_by_caller(spark):
    df = lines_df(spark, ["a b  a", "b"])
    by_expr = map_reduce_lines(df, "value", lambda c: F.split(c, " +"))
    by_python = map_reduce_lines(df, "value", py_mapper=lambda s: s.split())
    assert sorted(by_expr.collect()) == sorted(by_python.collect()) == [("a", 2), ("b", 2)]


def test_lines_below_matches_directory_prefix_only(spark):
    df = spark.createDataFrame([("w/d3/x.txt",), ("w/d3/sub/y.txt",), ("w/d30/z.txt",), ("w/d3",)], "src_file string")
    assert sorted(r[0] for r in lines_below(df, "w/d3").collect()) == ["w/d3/sub/y.txt", "w/d3/x.txt"]


TRAFFIC = [
    # Made-up log lines: tab-separated time, ip, url, traffic.
    (1, "t1\t192.0.2.1\t/a\t100"),
    (2, "t2\t192.0.2.1\t/a\txx50"),
    (3, "t3\t192.0.2.2\t/b\t\textra"),
    (4, "t4\t192.0.2.2\t/b\t"),
    (5, "t5\t192.0.2.2\t/b\t 7"),
    (6, "t6\t192.0.2.3\t/c\tn/a"),
    (7, "t7\t192.0.2.3"),
    (8, "t8\t192.0.2.3\t/c\t   "),
    (9, "t9\t192.0.2.4\t/d\t9999999999"),
]


@pytest.fixture
def traffic_df(spark):
    return spark.createDataFrame(TRAFFIC, "line_id long, line string")


def test_traffic_parse_and_reject_reasons(traffic_df):
    parsed = parse_traffic_log(traffic_df)
    reasons = {r.line_id: r.reason for r in traffic_rejects(parsed).collect()}
    assert reasons == {2: "bad_number", 4: "short", 5: "bad_number", 6: "bad_number", 7: "short"}
    valid = {r.line_id: r.traffic for r in valid_traffic(parsed).collect()}
    assert valid == {1: 100, 3: 0, 8: 0, 9: 9999999999}


def test_traffic_totals_per_ip(traffic_df):
    totals = dict(traffic_by_ip(valid_traffic(parse_traffic_log(traffic_df))).collect())
    assert totals == {"192.0.2.1": 100, "192.0.2.2": 0, "192.0.2.3": 0, "192.0.2.4": 9999999999}


def test_one_pass_totals_and_rejects_match_two_passes(traffic_df):
    from batchlens.operators.logs import split_totals, totals_with_rejects

    parsed = parse_traffic_log(traffic_df)
    totals, rejects = split_totals(totals_with_rejects(parsed))
    assert sorted(totals.collect()) == sorted(traffic_by_ip(valid_traffic(parsed)).collect())
    assert sorted(rejects.collect()) == sorted(traffic_rejects(parsed).collect())


def test_repaired_traffic_strips_marker_and_fails_on_other_junk(spark, traffic_df):
    good = spark.createDataFrame([(1, "t\tip\t/a\txx50"), (2, "t\tip\t/a\t\tx"), (3, "t\tip\t/a\t7")],
                                 "line_id long, line string")
    assert sorted((r.line_id, r.traffic) for r in repaired_traffic(good).collect()) == [(1, 50), (2, 0), (3, 7)]
    with pytest.raises(Exception, match="short|unrepairable"):
        repaired_traffic(traffic_df).collect()


def test_access_log_counts_from_the_end(spark):
    rows = [
        # Made-up access lines; the third lacks the two optional middle fields.
        (1, "1000 \tp1\tap1\t192.0.2.1\ta.example\tnews\t1\t1\t100\t200\t200"),
        (2, "1001 \tp1\tap1\t192.0.2.1\t\t\t1\t1\t10\t20\t200"),
        (3, "1002 \tp2\tap2\t192.0.2.2\t1\t1\t5\t0\t200"),
    ]
    parsed = parse_access_log(spark.createDataFrame(rows, "line_id long, line string"))
    assert sorted(traffic_by_subscriber(parsed).collect()) == [("p1", 110, 220, 330), ("p2", 5, 0, 5)]


def test_access_log_fails_on_non_numbers(spark):
    df = spark.createDataFrame([(1, "1\tp\ta\tb\tc\tx\t200")], "line_id long, line string")
    with pytest.raises(Exception, match="not a number"):
        parse_access_log(df).collect()


@pytest.mark.parametrize("line", ["1\tp", "1\tp\ta\tb\tc\tx\t200"])
def test_access_log_checks_lines_whatever_is_selected(spark, line):
    parsed = parse_access_log(spark.createDataFrame([(1, line)], "line_id long, line string"))
    for use in (parsed.count, parsed.limit(3).collect, parsed.select("phone").collect):
        with pytest.raises(Exception, match="not a number|fewer than 4"):
            use()


def test_traffic_beyond_64_bits_is_rejected(spark):
    df = spark.createDataFrame([(1, "t\tip\t/a\t12345678901234567890"), (2, "t\tip\t/a\t5")], "line_id long, line string")
    parsed = parse_traffic_log(df)
    assert [tuple(r) for r in traffic_rejects(parsed).collect()] == [(1, "t", "bad_number")]
    assert [tuple(r) for r in traffic_by_ip(valid_traffic(parsed)).collect()] == [("ip", 5)]


def test_tree_job_takes_the_callers_mapper(spark, data_root):
    import os

    from batchlens.plans.words import tree_word_count

    data_dir = os.path.join(data_root, "sf0.001")
    default = dict(tree_word_count(spark, data_dir).collect())
    folded = dict(tree_word_count(spark, data_dir, mapper=lambda c: F.split(F.lower(c), ",")).collect())
    assert sum(folded.values()) >= sum(default.values())
    assert folded.get("hadoop", 0) >= default.get("hadoop", 0)


def test_batches_of_three_lines_count_like_one_pass(spark):
    from batchlens.operators.positional import line_batches

    block = ["a,a,a,b", "c,c", "d"] * 3
    rows = [("f", i + 1, v) for i, v in enumerate(block)]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, value string")
    units = line_batches(lines, "src_file", "line_no", 3, "batch_no")
    assert sorted({r.batch_no for r in units.collect()}) == [0, 1, 2]
    by_unit = word_count_folded(units, unit=["src_file", "batch_no"])
    assert sorted(by_unit.collect()) == sorted(word_count_folded(lines).collect()) == [("a", 9), ("b", 3), ("c", 6), ("d", 3)]
