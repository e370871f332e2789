"""Jobs whose result SQL cannot state, checked against exact or brute-force versions on the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchlens.functions.text import field, split_fields, whitespace_tokens
from batchlens.plans import scores, traffic, words

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_ips_within_five_percent(spark, data_dir):
    exact = traffic.ip_traffic_totals(spark, data_dir).count()
    approx = traffic.approx_distinct_ips(spark, data_dir).first().approx_distinct
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_tokens_within_five_percent(spark, data_dir):
    exact = words.vocabulary(spark, data_dir).count()
    approx = words.approx_distinct_tokens(spark, data_dir).first().approx_distinct
    assert abs(approx - exact) <= 0.05 * exact


def test_sample_is_repeatable_whole_and_sized(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "traffic_lines.parquet"))
    first = traffic.sample_traffic_lines(spark, data_dir)
    again = traffic.sample_traffic_lines(spark, data_dir)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    assert len({r[0] for r in a}) == len(a)
    assert first.join(lines, list(lines.columns), "left_anti").count() == 0
    n = lines.count()
    assert abs(len(a) - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
    other_seed = traffic.sample_traffic_lines(spark, data_dir, seed=11).count()
    assert abs(other_seed - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_partition_by_ip_law(spark, data_dir):
    rows = traffic.partition_by_ip(spark, data_dir).collect()
    n = spark.read.parquet(os.path.join(data_dir, "traffic_lines.parquet")).count()
    assert len(rows) == n and len({r.line_id for r in rows}) == n
    parts = {}
    for r in rows:
        assert 0 <= r.part <= 7
        parts.setdefault(r.ip, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())


def test_bloom_probe_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    got = {(r.line_id, r.token) for r in traffic.bloom_probe_traffic(spark, data_dir).collect()}
    lines = spark.read.parquet(os.path.join(data_dir, "traffic_lines.parquet"))
    keys = {r.key for r in spark.read.parquet(os.path.join(data_dir, "watch_keys.parquet")).collect() if r.key}
    staged = lines.select("line_id", split_fields("line", "\t").alias("f")).where(F.size("f") >= 2)
    tokens = [(r.line_id, r.token, r.ip) for r in staged.select(
        "line_id", field("f", 2).alias("ip"), F.explode(whitespace_tokens(field("f", 2))).alias("token")).collect()]
    exact = {(i, t) for i, t, _ in tokens if t in keys}
    assert exact <= got
    extra_lines = {i for i, t in got - exact}
    non_key_lines = {i for i, _, ip in tokens if ip not in keys}
    assert len(extra_lines) <= 0.02 * max(len(non_key_lines), 1)


def test_repaired_traffic_fails_on_shipped_lines(spark, data_dir):
    with pytest.raises(Exception, match="unrepairable|short"):
        traffic.repaired_traffic(spark, data_dir).collect()


def test_score_report_agrees_with_the_single_jobs(spark, data_dir):
    rep = {(r.question, r.variant): r.value for r in scores.score_report(spark, data_dir).collect()}
    counts = scores.student_counts(spark, data_dir).first()
    assert rep[("1", "rows")] == str(counts.under_20) and rep[("7", "rows")] == str(counts.class_13)
    means = {r.course: r.mean_score for r in scores.course_means(spark, data_dir).collect()}
    assert float(rep[("9", "mean_score")]) == pytest.approx(means["math"])
    ext = scores.course_extremes(spark, data_dir)
    math13 = ext.where("grade = 13 AND course = 'math'").first()
    assert rep[("20", "numeric")] == str(math13.max_score) and rep[("20", "text")] == math13.max_text
