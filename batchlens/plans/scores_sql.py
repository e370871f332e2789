r"""SQL statements of the exam-score job results (DuckDB dialect)."""

STUDENT_COUNTS_SQL = r"""
SELECT count(DISTINCT name) FILTER (WHERE age < 20) AS under_20,
       count(DISTINCT name) FILTER (WHERE age = 20) AS aged_20,
       count(DISTINCT name) FILTER (WHERE age > 20) AS over_20,
       count(DISTINCT name) FILTER (WHERE gender = '男') AS male,
       count(DISTINCT name) FILTER (WHERE gender = '女') AS female,
       count(DISTINCT name) FILTER (WHERE grade = 12) AS class_12,
       count(DISTINCT name) FILTER (WHERE grade = 13) AS class_13
FROM exam_scores
"""

COURSE_MEANS_SQL = r"""
SELECT course, avg(score) AS mean_score FROM exam_scores GROUP BY course
"""

STUDENT_MEANS_SQL = r"""
SELECT name, avg(score) AS avg_score,
       CAST(CASE WHEN count(score) > 0 THEN sum(score) // count(score) END AS INTEGER) AS avg_trunc
FROM exam_scores GROUP BY name
"""

CLASS_GENDER_MEANS_SQL = r"""
WITH single AS (
  SELECT grade, gender, avg(score) AS mean_score FROM exam_scores GROUP BY GROUPING SETS ((grade), (grade, gender))),
totals AS (SELECT grade, name, sum(score) AS t FROM exam_scores GROUP BY grade, name),
members AS (SELECT DISTINCT grade, gender, name FROM exam_scores),
means AS (
  SELECT grade, NULL::VARCHAR AS gender, avg(t) AS mean_total FROM totals GROUP BY grade
  UNION ALL
  SELECT m.grade, m.gender, avg(t.t) FROM members m JOIN totals t ON m.grade = t.grade AND m.name = t.name
  GROUP BY m.grade, m.gender)
SELECT s.grade, s.gender, s.mean_score, m.mean_total
FROM single s JOIN means m ON s.grade = m.grade AND s.gender IS NOT DISTINCT FROM m.gender
"""

COURSE_EXTREMES_SQL = r"""
SELECT grade, course, min(score) AS min_score, max(score) AS max_score,
       min(CAST(score AS VARCHAR)) AS min_text, max(CAST(score AS VARCHAR)) AS max_text
FROM exam_scores WHERE score IS NOT NULL GROUP BY grade, course
"""

STUDENTS_TOTAL_ABOVE_SQL = r"""
WITH totals AS (SELECT grade, gender, name, sum(score) AS t FROM exam_scores GROUP BY grade, gender, name)
SELECT grade, gender, count(DISTINCT CASE WHEN t > 150 THEN name END) AS n_students
FROM totals GROUP BY GROUPING SETS ((grade), (grade, gender))
"""

QUALIFIED_STUDENTS_SQL = r"""
WITH adults AS (SELECT * FROM exam_scores WHERE age >= 19),
stats AS (SELECT name, sum(score) AS total, avg(score) AS mean FROM adults GROUP BY name)
SELECT a.name, s.mean AS avg_score
FROM adults a JOIN stats s ON a.name = s.name
WHERE a.course = 'math' AND a.score >= 70 AND s.total > 150
"""

QUALIFIED_STUDENTS_BY_JOIN_SQL = r"""
WITH totals AS (SELECT name, sum(score) AS total FROM exam_scores GROUP BY name)
SELECT e.name, CAST(t.total // 3 AS INTEGER) AS avg_score
FROM exam_scores e JOIN totals t ON e.name = t.name
WHERE e.course = 'math' AND e.score >= 70 AND e.age >= 19 AND t.total > 150
"""

SCORES_WITH_STUDENT_STATS_SQL = r"""
WITH stats AS (SELECT name, CAST(sum(score) AS BIGINT) AS total, avg(score) AS mean FROM exam_scores GROUP BY name)
SELECT e.grade, e.name, e.age, e.gender, e.course, e.score, s.total, s.mean
FROM exam_scores e LEFT JOIN stats s ON e.name = s.name
"""

FIRST_LAST_COURSE_SQL = r"""
SELECT name, min(course) AS first_course, max(course) AS last_course FROM exam_scores GROUP BY name
"""

CLASS_SCORE_SHEET_SQL = r"""
WITH sheet AS (
  SELECT grade, name, CAST(sum(score) FILTER (WHERE course = 'chinese') AS BIGINT) AS chinese,
         CAST(sum(score) FILTER (WHERE course = 'math') AS BIGINT) AS math,
         CAST(sum(score) FILTER (WHERE course = 'english') AS BIGINT) AS english, CAST(sum(score) AS BIGINT) AS total
  FROM exam_scores GROUP BY grade, name)
SELECT *, rank() OVER (PARTITION BY grade ORDER BY total DESC NULLS LAST) AS place FROM sheet
"""
