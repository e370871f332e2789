r"""SQL statements of the member and cell-table job results (DuckDB dialect).

Member lines split on every comma, keeping empty fields; the fifth field (address) takes the rest of
the line. Row keys are the id as 4 big-endian bytes.
"""

MEMBER_FIELDS_CTE = r"""
member_split AS (SELECT line, string_split(line, ',') AS f FROM member_lines),
member_fields AS (
  SELECT line, f[1] AS id, f[2] AS name, f[3] AS age, f[4] AS sex,
         CASE WHEN len(f) >= 5 THEN array_to_string(f[5:], ',') END AS address
  FROM member_split)
"""

MEMBER_CELLS_CTE = MEMBER_FIELDS_CTE + r""",
member_keyed AS (
  SELECT unhex(lpad(to_hex(CAST(id AS BIGINT) & 4294967295), 8, '0')) AS row_key, id, name, age, sex, address
  FROM member_fields),
member_distinct AS (
  SELECT row_key, r.* FROM (
    SELECT row_key, max({'age': age, 'id': id, 'name': name, 'address': address, 'sex': sex}) AS r
    FROM member_keyed GROUP BY row_key)),
member_cells_raw AS (
  SELECT row_key,
         unnest(['o1', 'o1', 'o1', 'o2', 'o2']) AS family,
         unnest(['age', 'id', 'name', 'address', 'sex']) AS qualifier,
         encode(unnest([age, id, name, address, sex])) AS value
  FROM member_distinct),
member_cells AS (SELECT row_key, family, qualifier, value FROM member_cells_raw WHERE value IS NOT NULL)
"""

TYPED_MEMBER_RECORDS_SQL = "WITH" + MEMBER_FIELDS_CTE + r"""
SELECT CAST(id AS INTEGER) AS id, name, CAST(nullif(age, '') AS INTEGER) AS age, nullif(sex, '') AS sex, address
FROM member_fields
"""

BULK_LOAD_MEMBERS_SQL = "WITH" + MEMBER_CELLS_CTE + r"""
SELECT row_key, family, qualifier, value FROM member_cells
"""

PUT_MEMBER_CELLS_SQL = "WITH" + MEMBER_CELLS_CTE + r""",
merged AS (
  SELECT row_key, family, qualifier, value, 0 AS is_put, NULL::TIMESTAMP AS put_ts, NULL::BIGINT AS put_id
  FROM member_cells
  UNION ALL
  SELECT row_key, family, qualifier, value, 1, put_ts, put_id FROM cell_puts WHERE value IS NOT NULL)
SELECT row_key, family, qualifier, arg_max(value, (is_put, put_ts, put_id)) AS value
FROM merged GROUP BY row_key, family, qualifier
"""

GET_MEMBER_NAMES_SQL = "WITH" + MEMBER_CELLS_CTE + r"""
SELECT row_key, decode(value) AS name FROM member_cells
WHERE family = 'o1' AND qualifier = 'name' AND row_key IN (SELECT row_key FROM cell_puts)
"""

SCAN_MEMBER_ROWS_SQL = "WITH" + MEMBER_CELLS_CTE + r"""
SELECT row_key, map_from_entries(list_sort(list((family || ':' || qualifier, decode(value))))) AS cells
FROM member_cells GROUP BY row_key
"""
