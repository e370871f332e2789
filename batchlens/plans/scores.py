"""Jobs over exam results (``exam_scores``: grade, name, age, gender, course, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import scores as ops
from batchlens.operators.ranking import first_last
from batchlens.plans.common import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


def student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students under 20, aged 20, over 20, male, female, in class 12 and in class 13."""
    return ops.student_counts(_scores(spark, data_dir))


def course_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``course, mean_score``."""
    return ops.course_means(_scores(spark, data_dir))


def student_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_score, avg_trunc``."""
    return ops.student_means(_scores(spark, data_dir))


def class_gender_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``grade, gender, mean_score, mean_total`` per class and per class and gender."""
    return ops.class_gender_means(_scores(spark, data_dir))


def course_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``grade, course, min_score, max_score, min_text, max_text``."""
    return ops.course_extremes(_scores(spark, data_dir))


def students_total_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """``grade, gender, n_students`` with a total strictly above 150."""
    return ops.students_total_above(_scores(spark, data_dir), 150)


def qualified_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_score`` per qualifying math row (SQL reading)."""
    return ops.qualified_students(_scores(spark, data_dir))


def qualified_students_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_score`` (truncated total / 3) per qualifying math row (record-API reading)."""
    return ops.qualified_students_by_join(_scores(spark, data_dir))


def scores_with_student_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row with its student's ``total`` and ``mean``."""
    return ops.scores_with_student_stats(_scores(spark, data_dir))


def first_last_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, first_course, last_course`` in (course, score NULLs first) order."""
    return first_last(_scores(spark, data_dir), ["name"], "course", ["course", "score"], "first_course", "last_course")


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``question, variant, value``: the single-valued score answers, both readings where they differ."""
    return ops.score_report(_scores(spark, data_dir))


def class_score_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """``grade, name, chinese, math, english, total, place`` per student and class."""
    return ops.class_score_sheet(_scores(spark, data_dir))
