"""Login streaks and the exam-score questions on small invented inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchlens.operators import scores as sc
from batchlens.operators.streaks import day_lists, distinct_days, invalid_days, longest_streak, parse_days, streaks


def days_of(pairs):
    return [(n, d) for n, d in pairs]


@pytest.fixture
def logins(spark):
    u1 = ["0310", "0311", "0314", "0315", "0316", "0317", "0318", "0402"]
    u2 = ["1130", "1201", "1202", "1205"]
    rows = [("u1", f"2022{d}") for d in reversed(u1)] + [("u2", f"2022{d}") for d in u2]
    rows += [("u1", "20220315"), ("u3", "20231231"), ("u3", "20240101"), ("u3", "20240102"),
             ("u4", "20240228"), ("u4", "20240229"), ("u4", "20240301"), ("u4", "20240230"),
             ("u5", None), ("u5", ""), ("u5", "2024-01-01"), ("u1 ", "20220317")]
    return spark.createDataFrame(rows, "name string, day string")


def test_runs_and_longest(logins):
    parsed = parse_days(logins)
    days = distinct_days(parsed)
    runs = {(r.name, r.start.isoformat(), r.days) for r in streaks(days).collect()}
    assert {(n, d) for n, _, d in runs if n == "u1"} == {("u1", 5), ("u1", 2), ("u1", 1)}
    assert sorted(d for n, _, d in runs if n == "u2") == [1, 3]
    longest = dict(longest_streak(days).collect())
    assert longest == {"u1": 5, "u2": 3, "u3": 3, "u4": 3, "u1 ": 1}


def test_year_end_and_leap_day(logins):
    days = distinct_days(parse_days(logins))
    per_year = {(r.name, r.year): r.max_days for r in longest_streak(days, per_year=True).collect()}
    assert per_year[("u3", 2023)] == 1 and per_year[("u3", 2024)] == 2
    assert per_year[("u4", 2024)] == 3


def test_invalid_days_are_quarantined(logins):
    bad = sorted((r.name, r.day) for r in invalid_days(parse_days(logins)).collect())
    assert bad == [("u4", "20240230"), ("u5", ""), ("u5", "2024-01-01")]


def test_one_pass_classification_matches(logins):
    from batchlens.operators.streaks import classify_days, split_days

    parsed = parse_days(logins)
    days, bad = split_days(classify_days(parsed))
    assert sorted(days.collect()) == sorted(distinct_days(parsed).collect())
    assert sorted((r.name, r.day, r.rows) for r in bad.collect()) == [
        ("u4", "20240230", 1), ("u5", "", 1), ("u5", "2024-01-01", 1)]


def test_day_lists_sorted_distinct(logins):
    lists = dict(day_lists(distinct_days(parse_days(logins))).collect())
    assert lists["u3"] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert "u5" not in lists


MALE, FEMALE = "男", "女"


@pytest.fixture
def exam(spark):
    sheet = [
        (12, "ann", 18, FEMALE, 81, 64, 90),
        (12, "bo", 22, MALE, 40, 55, 55),
        (12, "cy", 20, MALE, 62, 71, 58),
        (13, "di", 21, FEMALE, 95, 88, 76),
        (13, "ed", 19, MALE, 47, 39, 61),
    ]
    rows = [(g, n, a, s, c, v) for g, n, a, s, *vals in sheet for c, v in zip(["chinese", "math", "english"], vals)]
    return spark.createDataFrame(rows, "grade int, name string, age int, gender string, course string, score int")


def test_counts_q1_to_q7(exam):
    r = sc.student_counts(exam).first()
    assert (r.under_20, r.aged_20, r.over_20, r.male, r.female, r.class_12, r.class_13) == (2, 1, 2, 3, 2, 3, 2)


def test_means_q8_to_q11(exam):
    means = {r.course: round(r.mean_score, 2) for r in sc.course_means(exam).collect()}
    assert means == {"chinese": 65.0, "math": 63.4, "english": 68.0}
    per_student = {r.name: (round(r.avg_score, 2), r.avg_trunc) for r in sc.student_means(exam).collect()}
    assert per_student == {"ann": (78.33, 78), "bo": (50.0, 50), "cy": (63.67, 63), "di": (86.33, 86), "ed": (49.0, 49)}


def test_class_means_both_readings_q12_to_q17(exam):
    got = {(r.grade, r.gender): (round(r.mean_score, 2), round(r.mean_total, 2))
           for r in sc.class_gender_means(exam).collect()}
    assert got[(12, None)][0] == 64.0
    assert got[(12, MALE)] == (56.83, 170.5)
    assert got[(12, FEMALE)] == (78.33, 235.0)
    assert got[(13, None)][0] == 67.67
    assert got[(13, MALE)] == (49.0, 147.0)
    assert got[(13, FEMALE)] == (86.33, 259.0)


def test_extremes_q18_to_q20_numeric_and_text(spark, exam):
    ext = {(r.grade, r.course): r for r in sc.course_extremes(exam).collect()}
    assert max(ext[(12, "chinese")].max_score, ext[(13, "chinese")].max_score) == 95
    assert ext[(12, "chinese")].min_score == 40
    assert ext[(13, "math")].max_score == 88
    hundred = exam.union(spark.createDataFrame([(13, "fay", 18, FEMALE, "math", 100)], exam.schema))
    e2 = {(r.grade, r.course): r for r in sc.course_extremes(hundred).collect()}
    assert e2[(13, "math")].max_score == 100 and e2[(13, "math")].max_text == "88"


def test_total_above_strict_q21(exam):
    got = {(r.grade, r.gender): r.n_students for r in sc.students_total_above(exam, 150).collect()}
    assert got[(12, None)] == 2 and got[(12, FEMALE)] == 1 and got[(12, MALE)] == 1


def test_q22_both_readings(spark, exam):
    sql_reading = sorted((r.name, round(r.avg_score, 2)) for r in sc.qualified_students(exam).collect())
    assert sql_reading == [("cy", 63.67), ("di", 86.33)]
    by_join = sorted(tuple(r) for r in sc.qualified_students_by_join(exam).collect())
    assert by_join == [("cy", 63), ("di", 86)]
    twice = exam.union(spark.createDataFrame([(13, "di", 21, FEMALE, "math", 90)], exam.schema))
    assert [r.name for r in sc.qualified_students(twice).collect()].count("di") == 2


def test_student_stats_attached_to_every_row(exam):
    rows = sc.scores_with_student_stats(exam).collect()
    assert len(rows) == 15
    assert {r.total for r in rows if r.name == "ann"} == {235}


def test_score_report_has_both_readings(exam):
    rep = {(r.question, r.variant): r.value for r in sc.score_report(exam).collect()}
    assert rep[("1", "rows")] == "2" and rep[("13", "mean_total")] == "170.5"
    assert rep[("21", "any_gender")] == "2" and rep[("21", "female")] == "1"
    assert rep[("18", "numeric")] == "95"


def test_null_scores_are_ignored(spark):
    df = spark.createDataFrame([(12, "n", 18, MALE, "math", None)],
                               "grade int, name string, age int, gender string, course string, score int")
    r = sc.student_means(df).first()
    assert r.avg_score is None and r.avg_trunc is None
    assert sc.course_means(df).first().mean_score is None
    assert sc.student_counts(df.where(F.lit(False))).first().male == 0
