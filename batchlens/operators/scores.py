"""The exam-score report: one row per (student, course) with class, age and gender.

``name`` alone identifies a student. Where two readings of a question disagree (mean single score or
mean student total, numeric or text extremes, exact or truncated means) both are offered. Every
function is one or two aggregation stages; totals per student are computed once and reused instead of
re-reading the input per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.relational import count_distinct_where, key_stats, truncated_mean

# Gender labels as the score sheets write them (male, female).
MALE = "男"
FEMALE = "女"
COURSES = ("chinese", "math", "english")


def student_counts(scores: DataFrame) -> DataFrame:
    """Distinct students by age band, gender and class (one row, seven counts)."""
    return count_distinct_where(scores, "name", {
        "under_20": F.col("age") < 20,
        "aged_20": F.col("age") == 20,
        "over_20": F.col("age") > 20,
        "male": F.col("gender") == MALE,
        "female": F.col("gender") == FEMALE,
        "class_12": F.col("grade") == 12,
        "class_13": F.col("grade") == 13,
    })


def course_means(scores: DataFrame) -> DataFrame:
    """``course, mean_score``: mean of the non-NULL scores of every row of the course."""
    return scores.groupBy("course").agg(F.avg("score").alias("mean_score"))


def student_means(scores: DataFrame) -> DataFrame:
    """``name, avg_score, avg_trunc``: exact mean and the sum-div-count mean truncated toward zero."""
    return scores.groupBy("name").agg(F.avg("score").alias("avg_score"), truncated_mean("score").alias("avg_trunc"))


def class_gender_means(scores: DataFrame) -> DataFrame:
    """``grade, gender, mean_score, mean_total`` per class (gender NULL) and per class and gender.

    ``mean_score`` averages single scores; ``mean_total`` averages, over the group's distinct students,
    each student's sum of scores within that class.
    """
    single = (scores.groupingSets([["grade"], ["grade", "gender"]], "grade", "gender")
              .agg(F.avg("score").alias("mean_score")))
    totals = scores.groupBy("grade", "name").agg(F.sum("score").alias("_total"))
    by_grade = totals.groupBy("grade").agg(F.avg("_total").alias("mean_total")).withColumn(
        "gender", F.lit(None).cast("string"))
    members = scores.select("grade", "gender", "name").distinct()
    by_gender = (members.join(totals, ["grade", "name"])
                 .groupBy("grade", "gender").agg(F.avg("_total").alias("mean_total")))
    means = by_grade.unionByName(by_gender)
    return single.join(means, [single.grade == means.grade, single.gender.eqNullSafe(means.gender)]).select(
        single.grade, single.gender, "mean_score", "mean_total")


def course_extremes(scores: DataFrame) -> DataFrame:
    """``grade, course, min_score, max_score, min_text, max_text`` over non-NULL scores."""
    text = F.col("score").cast("string")
    return (scores.where(F.col("score").isNotNull()).groupBy("grade", "course")
            .agg(F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.min(text).alias("min_text"), F.max(text).alias("max_text")))


def students_total_above(scores: DataFrame, threshold: int = 150) -> DataFrame:
    """``grade, gender, n_students``: students whose (name, class, gender) total is above ``threshold``.

    One row per class with gender NULL and per (class, gender); a group with rows but no such student
    reports 0.
    """
    totals = scores.groupBy("grade", "gender", "name").agg(F.sum("score").alias("_total"))
    passing = F.when(F.col("_total") > threshold, F.col("name"))
    return (totals.groupingSets([["grade"], ["grade", "gender"]], "grade", "gender")
            .agg(F.count_distinct(passing).cast("bigint").alias("n_students")))


def qualified_students(scores: DataFrame, min_total: int = 150, course: str = "math",
                       min_score: int = 70, min_age: int = 19) -> DataFrame:
    """``name, avg_score`` per qualifying ``course`` row, by the SQL reading.

    Rows under ``min_age`` are dropped first; each student's total and mean are taken over the rest;
    then the ``course`` rows with at least ``min_score`` whose student totals more than ``min_total``
    are kept, one output row each.
    """
    adults = scores.where(F.col("age") >= min_age)
    stats = key_stats(adults, "name", "score").where(F.col("total") > min_total)
    picks = adults.where((F.col("course") == course) & (F.col("score") >= min_score)).select("name")
    return picks.join(stats, "name").select("name", F.col("mean").alias("avg_score"))


def qualified_students_by_join(scores: DataFrame, min_total: int = 150, course: str = "math",
                               min_score: int = 70, min_age: int = 19, divisor: int = 3) -> DataFrame:
    """``name, avg_score`` by the record-API reading: totals over all rows, age tested on the course
    row, and the mean as the total divided by ``divisor``, truncated."""
    totals = scores.groupBy("name").agg(F.sum("score").alias("total")).where(F.col("total") > min_total)
    picks = scores.where((F.col("course") == course) & (F.col("score") >= min_score)
                         & (F.col("age") >= min_age)).select("name")
    return picks.join(totals, "name").select("name", F.expr(f"total div {int(divisor)}").cast("int").alias("avg_score"))


def scores_with_student_stats(scores: DataFrame) -> DataFrame:
    """Every row with its student's ``total`` (bigint) and ``mean`` (double) over all rows of the name."""
    stats = key_stats(scores, "name", "score")
    return scores.join(stats, "name", "left").select(*scores.columns, "total", "mean")


def score_report(scores: DataFrame) -> DataFrame:
    """``question, variant, value``: the single-valued answers of the score questions, both readings.

    One conditional aggregate over the rows and one over per-student totals, unpivoted into rows.
    """
    g12, g13 = F.col("grade") == 12, F.col("grade") == 13
    male, female = F.col("gender") == MALE, F.col("gender") == FEMALE
    counts = student_counts(scores)
    row_aggs = scores.agg(
        F.avg(F.when(F.col("course") == "chinese", F.col("score"))).alias("q08"),
        F.avg(F.when(F.col("course") == "math", F.col("score"))).alias("q09"),
        F.avg(F.when(F.col("course") == "english", F.col("score"))).alias("q10"),
        F.avg(F.when(g12, F.col("score"))).alias("q12"),
        F.avg(F.when(g12 & male, F.col("score"))).alias("q13"),
        F.avg(F.when(g12 & female, F.col("score"))).alias("q14"),
        F.avg(F.when(g13, F.col("score"))).alias("q15"),
        F.avg(F.when(g13 & male, F.col("score"))).alias("q16"),
        F.avg(F.when(g13 & female, F.col("score"))).alias("q17"),
        F.max(F.when(F.col("course") == "chinese", F.col("score"))).alias("q18"),
        F.min(F.when(g12 & (F.col("course") == "chinese"), F.col("score"))).alias("q19"),
        F.max(F.when(g13 & (F.col("course") == "math"), F.col("score"))).alias("q20"),
        F.max(F.when(F.col("course") == "chinese", F.col("score").cast("string"))).alias("q18t"),
        F.min(F.when(g12 & (F.col("course") == "chinese"), F.col("score").cast("string"))).alias("q19t"),
        F.max(F.when(g13 & (F.col("course") == "math"), F.col("score").cast("string"))).alias("q20t"),
    )
    totals = scores.groupBy("grade", "gender", "name").agg(F.sum("score").alias("t"))
    total_aggs = totals.agg(
        F.avg(F.when((F.col("grade") == 12) & (F.col("gender") == MALE), F.col("t"))).alias("q13t"),
        F.avg(F.when((F.col("grade") == 12) & (F.col("gender") == FEMALE), F.col("t"))).alias("q14t"),
        F.avg(F.when((F.col("grade") == 13) & (F.col("gender") == MALE), F.col("t"))).alias("q16t"),
        F.avg(F.when((F.col("grade") == 13) & (F.col("gender") == FEMALE), F.col("t"))).alias("q17t"),
        F.count_distinct(F.when((F.col("grade") == 12) & (F.col("t") > 150), F.col("name"))).alias("q21"),
        F.count_distinct(F.when((F.col("grade") == 12) & (F.col("gender") == FEMALE) & (F.col("t") > 150),
                                F.col("name"))).alias("q21g"),
    )
    spec = [
        ("1", "rows", "under_20"), ("2", "rows", "aged_20"), ("3", "rows", "over_20"), ("4", "rows", "male"),
        ("5", "rows", "female"), ("6", "rows", "class_12"), ("7", "rows", "class_13"),
        ("8", "mean_score", "q08"), ("9", "mean_score", "q09"), ("10", "mean_score", "q10"),
        ("12", "mean_score", "q12"), ("13", "mean_score", "q13"), ("13", "mean_total", "q13t"),
        ("14", "mean_score", "q14"), ("14", "mean_total", "q14t"), ("15", "mean_score", "q15"),
        ("16", "mean_score", "q16"), ("16", "mean_total", "q16t"), ("17", "mean_score", "q17"),
        ("17", "mean_total", "q17t"), ("18", "numeric", "q18"), ("18", "text", "q18t"),
        ("19", "numeric", "q19"), ("19", "text", "q19t"), ("20", "numeric", "q20"), ("20", "text", "q20t"),
        ("21", "any_gender", "q21"), ("21", "female", "q21g"),
    ]
    stacked = None
    for frame in (counts, row_aggs, total_aggs):
        entries = [(q, v, c) for q, v, c in spec if c in frame.columns]
        rows = frame.select(F.inline(F.array(*[
            F.struct(F.lit(q).alias("question"), F.lit(v).alias("variant"),
                     F.col(c).cast("string").alias("value")) for q, v, c in entries])))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def class_score_sheet(scores: DataFrame) -> DataFrame:
    """``grade, name, chinese, math, english, total, place``: one line per student and class.

    Places compare totals within a class; equal ones share a place. They are counted from the distinct totals, of
    which there are few, so that a class of any size is never sorted by one task. Students without a total come last.
    """
    of_course = [F.sum(F.when(F.col("course") == c, F.col("score"))).cast("bigint").alias(c) for c in COURSES]
    sheet = scores.groupBy("grade", "name").agg(*of_course, F.sum("score").cast("bigint").alias("total"))
    higher = Window.partitionBy("grade").orderBy(F.desc_nulls_last("total")).rowsBetween(Window.unboundedPreceding, -1)
    places = sheet.groupBy("grade", "total").agg(F.count("*").alias("n")).select(
        F.col("grade").alias("_grade"), F.col("total").alias("_total"),
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("place"))
    same = F.col("grade").eqNullSafe(F.col("_grade")) & F.col("total").eqNullSafe(F.col("_total"))
    return sheet.join(places, same).select("grade", "name", *COURSES, "total", "place")
