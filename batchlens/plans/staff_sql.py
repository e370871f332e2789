r"""SQL statements of the employee job results (DuckDB dialect)."""

STAFF_FIELDS_CTE = r"""
staff_fields AS (
  SELECT CASE WHEN length(line) > 0 AND length(regexp_replace(line, ' +$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM staff_lines)
"""

STAFF_CELLS_CTE = STAFF_FIELDS_CTE + r""",
staff_cells_raw AS (
  SELECT encode(f[1]) AS row_key, 'info' AS family, unnest(['empno', 'ename', 'job', 'mgr', 'hiredate', 'sal',
         'comm', 'deptno']) AS qualifier, encode(unnest(f[1:8])) AS value
  FROM staff_fields),
staff_cells AS (
  SELECT row_key, family, qualifier, max(value) AS value FROM staff_cells_raw
  WHERE value IS NOT NULL GROUP BY row_key, family, qualifier)
"""

PARSE_STAFF_LINES_SQL = "WITH" + STAFF_FIELDS_CTE + r"""
SELECT CAST(nullif(f[1], 'null') AS BIGINT) AS empno, nullif(f[2], 'null') AS ename, nullif(f[3], 'null') AS job,
       CAST(nullif(f[4], 'null') AS BIGINT) AS mgr,
       CAST(strptime(nullif(f[5], 'null'), '%Y-%-m-%-d') AS DATE) AS hiredate,
       CAST(nullif(f[6], 'null') AS DECIMAL(10,2)) AS sal, CAST(nullif(f[7], 'null') AS DECIMAL(10,2)) AS comm,
       CAST(nullif(f[8], 'null') AS INTEGER) AS deptno
FROM staff_fields
"""

STAFF_TO_CELLS_SQL = "WITH" + STAFF_CELLS_CTE + r"""
SELECT row_key, family, qualifier, value FROM staff_cells
"""

HEADCOUNT_BY_DEPARTMENT_SQL = "WITH" + STAFF_CELLS_CTE + r"""
SELECT decode(value) AS deptno, count(DISTINCT row_key) AS n
FROM staff_cells WHERE family = 'info' AND qualifier = 'deptno' GROUP BY decode(value)
"""

STAFF_CELLS_ROUND_TRIP_SQL = "WITH" + STAFF_CELLS_CTE + r""",
pivoted AS (
  SELECT row_key,
         max(decode(value)) FILTER (WHERE qualifier = 'empno') AS empno,
         max(decode(value)) FILTER (WHERE qualifier = 'ename') AS ename,
         max(decode(value)) FILTER (WHERE qualifier = 'job') AS job,
         max(decode(value)) FILTER (WHERE qualifier = 'mgr') AS mgr,
         max(decode(value)) FILTER (WHERE qualifier = 'hiredate') AS hiredate,
         max(decode(value)) FILTER (WHERE qualifier = 'sal') AS sal,
         max(decode(value)) FILTER (WHERE qualifier = 'comm') AS comm,
         max(decode(value)) FILTER (WHERE qualifier = 'deptno') AS deptno
  FROM staff_cells WHERE family = 'info' GROUP BY row_key)
SELECT CAST(nullif(empno, 'null') AS BIGINT) AS empno, nullif(ename, 'null') AS ename, nullif(job, 'null') AS job,
       CAST(nullif(mgr, 'null') AS BIGINT) AS mgr,
       CAST(strptime(nullif(hiredate, 'null'), '%Y-%-m-%-d') AS DATE) AS hiredate,
       CAST(nullif(sal, 'null') AS DECIMAL(10,2)) AS sal, CAST(nullif(comm, 'null') AS DECIMAL(10,2)) AS comm,
       CAST(nullif(deptno, 'null') AS INTEGER) AS deptno
FROM pivoted
"""

# For employees whose chains end, as in a sound table; a circle would not.
STAFF_REPORTING_LINES_SQL = "WITH RECURSIVE" + STAFF_FIELDS_CTE + r""",
people AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS empno, CAST(nullif(f[4], 'null') AS BIGINT) AS mgr FROM staff_fields),
edges AS (SELECT a.empno, b.empno AS mgr FROM people a LEFT JOIN people b ON a.mgr = b.empno),
above AS (
  SELECT empno, mgr AS boss, 1 AS distance FROM edges WHERE mgr IS NOT NULL
  UNION ALL
  SELECT above.empno, edges.mgr, distance + 1 FROM above JOIN edges ON above.boss = edges.empno WHERE edges.mgr IS NOT NULL)
SELECT empno, CAST((SELECT count(*) FROM above a WHERE a.empno = e.empno) AS INTEGER) AS level,
       coalesce((SELECT arg_max(boss, distance) FROM above a WHERE a.empno = e.empno), empno) AS top,
       (SELECT count(*) FROM above a WHERE a.boss = e.empno AND distance = 1) AS direct,
       (SELECT count(*) FROM above a WHERE a.boss = e.empno) AS reports
FROM edges e
"""
