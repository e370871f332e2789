r"""SQL statements of the login-streak job results (DuckDB dialect)."""

LOGIN_DAYS_CTE = r"""
login_days AS (
  SELECT DISTINCT name, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d
  FROM logins
  WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
login_runs AS (
  SELECT name, d, year(d) AS y,
         d - CAST(row_number() OVER (PARTITION BY name ORDER BY d) AS INTEGER) AS anchor,
         d - CAST(row_number() OVER (PARTITION BY name, year(d) ORDER BY d) AS INTEGER) AS year_anchor
  FROM login_days)
"""

LOGIN_STREAKS_SQL = "WITH" + LOGIN_DAYS_CTE + r"""
SELECT name, min(d) AS start, max(d) AS "end", CAST(count(*) AS INTEGER) AS days
FROM login_runs GROUP BY name, anchor
"""

LONGEST_LOGIN_STREAK_SQL = "WITH" + LOGIN_DAYS_CTE + r""",
runs AS (SELECT name, count(*) AS days FROM login_runs GROUP BY name, anchor)
SELECT name, CAST(max(days) AS INTEGER) AS max_days FROM runs GROUP BY name
"""

LONGEST_LOGIN_STREAK_PER_YEAR_SQL = "WITH" + LOGIN_DAYS_CTE + r""",
runs AS (SELECT name, y, count(*) AS days FROM login_runs GROUP BY name, y, year_anchor)
SELECT name, CAST(y AS INTEGER) AS year, CAST(max(days) AS INTEGER) AS max_days FROM runs GROUP BY name, y
"""

USER_LOGIN_DAYS_SQL = "WITH" + LOGIN_DAYS_CTE + r"""
SELECT name, list_sort(list(d)) AS days FROM login_days GROUP BY name
"""

LOGIN_RETENTION_SQL = "WITH" + LOGIN_DAYS_CTE + r""",
weeks AS (SELECT DISTINCT name, CAST(date_trunc('week', d) AS DATE) AS week FROM login_days),
cohorts AS (SELECT name, min(week) AS cohort FROM weeks GROUP BY name),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, CAST((week - cohort) // 7 AS INTEGER) AS week_no, count(*) AS users, cohort_size,
       count(*) / cohort_size AS share
FROM weeks JOIN cohorts USING (name) JOIN sizes USING (cohort) GROUP BY cohort, week, cohort_size
"""
