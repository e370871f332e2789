r"""SQL statements of the payroll, file-listing and nested-list job results (DuckDB dialect)."""

TAGGED_NAMES_SQL = r"""
SELECT id, name, 'Name:' || coalesce(name, 'null') AS tagged FROM payroll
"""

BLOCK_FILL_STATS_SQL = r"""
WITH s AS (
  SELECT CAST(count(*) FILTER (WHERE length % block_size > 0) AS BIGINT) AS underfilled,
         CAST(coalesce(sum((length + block_size - 1) // block_size), 0) AS BIGINT) AS blocks
  FROM file_listing WHERE NOT is_dir)
SELECT underfilled, blocks, CASE WHEN blocks > 0 THEN underfilled / blocks END AS ratio FROM s
"""

SUFFIX_FILE_REPORT_SQL = r"""
SELECT path, count(*) OVER () AS matches FROM file_listing WHERE NOT is_dir AND ends_with(path, 'sh')
"""

SCALE_NESTED_VALUES_SQL = r"""
SELECT vec_id, list_transform(embedding, lambda x: x * CAST(2 AS FLOAT)) AS doubled FROM embeddings
"""

FLATTEN_SCALED_VALUES_SQL = r"""
SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS pos,
       unnest(embedding) * CAST(2 AS FLOAT) AS value
FROM embeddings
"""
