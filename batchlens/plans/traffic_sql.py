r"""SQL statements of the traffic-log job results (DuckDB dialect, views named after the tables).

Fields split on tab the ``String.split`` way: trailing tabs are stripped first, an empty line is one
empty field and a line of tabs only has none.
"""

TRAFFIC_PARSED_CTE = r"""
traffic_fields AS (
  SELECT line_id,
         CASE WHEN length(line) > 0 AND length(regexp_replace(line, '\t+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM traffic_lines),
traffic_parsed AS (
  SELECT line_id, f[1] AS time, f[2] AS ip, f[3] AS url, len(f) AS nf,
         CASE WHEN len(f) < 4 THEN 'short'
              WHEN NOT (regexp_full_match(f[4], ' *') OR regexp_full_match(f[4], '[0-9]+')) THEN 'bad_number'
         END AS reason,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], ' *') THEN 0::BIGINT
              WHEN len(f) >= 4 AND regexp_full_match(f[4], '[0-9]+') THEN CAST(f[4] AS BIGINT) END AS traffic
  FROM traffic_fields),
traffic_valid AS (SELECT * FROM traffic_parsed WHERE reason IS NULL)
"""

IP_TRAFFIC_TOTALS_SQL = "WITH" + TRAFFIC_PARSED_CTE + r"""
SELECT ip, CAST(sum(traffic) AS BIGINT) AS traffic FROM traffic_valid GROUP BY ip
"""

TRAFFIC_LOG_REJECTS_SQL = "WITH" + TRAFFIC_PARSED_CTE + r"""
SELECT line_id, reason FROM traffic_parsed WHERE reason IS NOT NULL
"""

PARSE_TRAFFIC_LOG_SQL = "WITH" + TRAFFIC_PARSED_CTE + r"""
SELECT line_id, time, ip, url, traffic FROM traffic_valid
"""

TOP_IPS_BY_TRAFFIC_SQL = "WITH" + TRAFFIC_PARSED_CTE + r""",
totals AS (SELECT ip, CAST(sum(traffic) AS BIGINT) AS traffic FROM traffic_valid GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY traffic DESC, ip) AS INTEGER) AS rank, ip, traffic
FROM totals ORDER BY traffic DESC, ip LIMIT 3
"""

FIRST_LAST_URL_PER_IP_SQL = "WITH" + TRAFFIC_PARSED_CTE + r"""
SELECT ip, arg_min(url, (time, line_id)) AS first_url, arg_max(url, (time, line_id)) AS last_url
FROM traffic_valid GROUP BY ip
"""

IP_URL_LISTS_SQL = "WITH" + TRAFFIC_PARSED_CTE + r"""
SELECT ip, list_sort(list(DISTINCT split_part(url, '?', 1))) AS paths FROM traffic_valid GROUP BY ip
"""

PREVIEW_TRAFFIC_LINES_SQL = r"""
SELECT line_id, src_file, line_no, line FROM traffic_lines ORDER BY line_id LIMIT 20
"""

INDEXED_TRAFFIC_LINES_SQL = r"""
SELECT line_id, CAST(row_number() OVER (ORDER BY line_id) - 1 AS BIGINT) AS idx FROM traffic_lines
"""

TRAFFIC_IPS_CTE = r"""
traffic_fields AS (
  SELECT line_id,
         CASE WHEN length(line) > 0 AND length(regexp_replace(line, '\t+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM traffic_lines),
traffic_ips AS (SELECT line_id, f[2] AS ip FROM traffic_fields WHERE len(f) >= 2),
watched AS (SELECT key, src_file AS key_file FROM watch_keys WHERE length(key) > 0)
"""

SALTED_IP_LINE_COUNTS_SQL = "WITH" + TRAFFIC_IPS_CTE + r"""
SELECT ip, count(*) AS n FROM traffic_ips GROUP BY ip
"""

WATCHED_TRAFFIC_LINES_SQL = "WITH" + TRAFFIC_IPS_CTE + r"""
SELECT line_id, ip FROM traffic_ips WHERE ip IN (SELECT key FROM watched)
"""

WATCHED_TRAFFIC_JOIN_SQL = "WITH" + TRAFFIC_IPS_CTE + r"""
SELECT line_id, ip, key_file FROM traffic_ips JOIN watched ON ip = key
"""

BLOOM_FILTER_BUILD_SQL = r"""
WITH keys AS (SELECT count(DISTINCT key) AS n FROM watch_keys WHERE length(key) > 0),
sized AS (SELECT n, CAST(floor(-n * ln(0.01) / (ln(2) * ln(2))) AS BIGINT) AS m FROM keys)
SELECT n, m, CAST(round(m / n * ln(2)) AS INTEGER) AS k FROM sized
"""

TRAFFIC_TIMED_CTE = TRAFFIC_PARSED_CTE + r""",
traffic_timed AS (
  SELECT v.*, l.line, try_strptime(v.time, '%Y-%m-%d %H:%M:%S') AS moment
  FROM traffic_valid v JOIN traffic_lines l USING (line_id)
  WHERE regexp_full_match(v.time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(v.time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

TRAFFIC_ARCHIVE_SQL = "WITH" + TRAFFIC_TIMED_CTE + r"""
SELECT line_id, CAST(moment AS DATE) AS day, time, ip, url, traffic
FROM traffic_timed QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_id) = 1
"""

TRAFFIC_SESSIONS_SQL = "WITH" + TRAFFIC_TIMED_CTE + r""",
marked AS (
  SELECT *, coalesce(epoch(moment) - epoch(lag(moment) OVER (PARTITION BY ip ORDER BY moment, line_id)) > 1800, true)
            AS starts
  FROM traffic_timed),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY moment, line_id ROWS UNBOUNDED PRECEDING)
            AS session
  FROM marked)
SELECT ip, min(time) AS start, max(time) AS "end", count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic
FROM numbered GROUP BY ip, session
"""

WATCH_FILE_HITS_SQL = "WITH" + TRAFFIC_PARSED_CTE + r""",
totals AS (SELECT ip, sum(traffic) AS traffic FROM traffic_valid GROUP BY ip),
listed AS (SELECT DISTINCT src_file, key FROM watch_keys)
SELECT src_file, count(*) FILTER (WHERE key <> '') AS keys,
       count(*) FILTER (WHERE key <> '' AND traffic IS NOT NULL) AS seen,
       CAST(coalesce(sum(traffic) FILTER (WHERE key <> ''), 0) AS BIGINT) AS traffic
FROM listed LEFT JOIN totals ON key = ip GROUP BY src_file
"""
