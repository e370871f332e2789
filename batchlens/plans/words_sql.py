r"""SQL statements of the word-count job results (DuckDB dialect).

Lines split on comma the ``String.split`` way: trailing commas are dropped, an empty line is one
empty token, a line of commas only has none.
"""

WORD_TOKENS_CTE = r"""
word_fields AS (
  SELECT src_file, line_no,
         CASE WHEN length(value) > 0 AND length(regexp_replace(value, ',+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM word_lines),
word_tokens AS (
  SELECT src_file, line_no, CAST(generate_subscripts(f, 1) AS INTEGER) AS pos, unnest(f) AS token
  FROM word_fields)
"""

WORD_COUNT_SQL = "WITH" + WORD_TOKENS_CTE + r"""
SELECT token AS word, count(*) AS n FROM word_tokens GROUP BY token
"""

WORD_COUNT_FOLDED_SQL = "WITH" + WORD_TOKENS_CTE + r"""
SELECT lower(token) AS word, count(*) AS n FROM word_tokens GROUP BY lower(token)
"""

VOCABULARY_SQL = "WITH" + WORD_TOKENS_CTE + r"""
SELECT DISTINCT token AS word FROM word_tokens
"""

TREE_WORD_COUNT_SQL = "WITH" + WORD_TOKENS_CTE + r"""
SELECT token AS word, count(*) AS n FROM word_tokens
WHERE starts_with(src_file, 'words/p00/d03/') GROUP BY token
"""

LINE_BATCHES_SQL = r"""
SELECT src_file, line_no,
       CAST((row_number() OVER (PARTITION BY src_file ORDER BY line_no) - 1) // 3 AS BIGINT) AS batch_no
FROM word_lines
"""

TOKENIZE_LINES_SQL = "WITH" + WORD_TOKENS_CTE + r"""
SELECT src_file, line_no, pos, token FROM word_tokens
"""

WORD_FILE_INDEX_SQL = "WITH" + WORD_TOKENS_CTE + r""",
counts AS (SELECT token AS word, src_file, count(*) AS n FROM word_tokens GROUP BY token, src_file)
SELECT word, src_file, n, count(*) OVER (PARTITION BY word) AS files,
       n * ln((SELECT count(DISTINCT src_file) FROM word_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""

TEXT_TREE_INVENTORY_SQL = r"""
SELECT src_file AS path, CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS length FROM word_lines GROUP BY src_file
UNION ALL
SELECT DISTINCT regexp_replace(src_file, '[^/]*$', '') || unnest(['_SUCCESS', '.done']), 0 FROM word_lines
"""
