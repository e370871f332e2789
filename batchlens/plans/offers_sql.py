r"""SQL statements of the offer job results (DuckDB dialect)."""

GROUPED_TOP_OFFERS_SQL = r"""
SELECT id, rank, offer_id, thing, price FROM (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY price DESC, offer_id) AS INTEGER) AS rank,
         offer_id, thing, price
  FROM offers WHERE price IS NOT NULL)
WHERE rank <= 2
"""

TOP_DISTINCT_PRICES_SQL = r"""
WITH best AS (
  SELECT price, offer_id, thing,
         row_number() OVER (PARTITION BY price ORDER BY thing DESC, offer_id DESC) AS r
  FROM offers WHERE price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY price DESC) AS INTEGER) AS rank, price, offer_id, thing
FROM best WHERE r = 1 ORDER BY price DESC LIMIT 3
"""

TOP_OFFERS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY price DESC, thing DESC, offer_id) AS INTEGER) AS rank,
       offer_id, thing, price
FROM offers WHERE price IS NOT NULL ORDER BY price DESC, thing DESC, offer_id LIMIT 3
"""

OFFERS_SECONDARY_SORT_SQL = r"""
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY price DESC NULLS LAST, offer_id) AS INTEGER) AS pos,
       offer_id, price
FROM offers
"""

SORTED_OFFERS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, offer_id) AS BIGINT) AS pos, offer_id, price
FROM offers
"""

FILTERED_OFFERS_SQL = r"""
SELECT offer_id, id, thing, price FROM offers WHERE id % 2 = 0 AND price > 100
"""

OFFER_COUNTS_PER_ID_SQL = r"""
WITH sums AS (
  SELECT id, count(*) AS n, count(price) AS priced,
         CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS total
  FROM offers GROUP BY id)
SELECT id, n, priced, total, CASE WHEN priced > 0 THEN total / priced END AS mean FROM sums
"""

PER_TASK_PRICE_TRANSFORM_SQL = r"""
SELECT offer_id, price * 2 AS price2 FROM offers
"""

ZIP_OFFERS_SQL = r"""
WITH l AS (SELECT offer_id, row_number() OVER (ORDER BY offer_id) - 1 AS idx FROM offers),
r AS (SELECT offer_id, row_number() OVER (ORDER BY price DESC NULLS LAST, offer_id) - 1 AS idx FROM offers)
SELECT CAST(l.idx AS BIGINT) AS idx, l.offer_id AS left_offer_id, r.offer_id AS right_offer_id
FROM l JOIN r ON l.idx = r.idx
"""
