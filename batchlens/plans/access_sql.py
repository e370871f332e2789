r"""SQL statements of the access-log job results (DuckDB dialect)."""

ACCESS_PARSED_CTE = r"""
access_fields AS (
  SELECT line_id,
         CASE WHEN length(line) > 0 AND length(regexp_replace(line, '\t+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM access_lines),
access_parsed AS (
  SELECT line_id, f[2] AS phone, CAST(f[len(f) - 2] AS BIGINT) AS up, CAST(f[len(f) - 1] AS BIGINT) AS down
  FROM access_fields)
"""

PARSE_ACCESS_LOG_SQL = "WITH" + ACCESS_PARSED_CTE + r"""
SELECT line_id, phone, up, down FROM access_parsed
"""

SUBSCRIBER_TRAFFIC_TOTALS_SQL = "WITH" + ACCESS_PARSED_CTE + r"""
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM access_parsed GROUP BY phone
"""

SUBSCRIBER_TOP_HOSTS_SQL = "WITH" + ACCESS_PARSED_CTE + r""",
hosts AS (
  SELECT phone, CASE WHEN len(f) >= 10 THEN nullif(f[5], '') END AS host, CAST(sum(up + down) AS BIGINT) AS bytes
  FROM access_parsed JOIN access_fields USING (line_id) GROUP BY ALL)
SELECT phone, host, bytes,
       CAST(row_number() OVER (PARTITION BY phone ORDER BY bytes DESC, host ASC NULLS LAST) AS INTEGER) AS rank
FROM hosts
"""
