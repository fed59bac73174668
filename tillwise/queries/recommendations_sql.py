"""DuckDB SQL for the queries that use the product candidates."""

from tillwise.queries.invoices_sql import CLEAN_TABLE_CTES
from tillwise.queries.similarity_sql import SIMILAR_UPDATED_PRODUCTS, SIMILAR_PRODUCTS

CANDIDATE_CTES = f"candidates AS MATERIALIZED ({SIMILAR_PRODUCTS})"

LOOKUP_ROWS = f"""
WITH {CANDIDATE_CTES}
SELECT request_id, rank, c.product_id AS requested_id, p.product_id, title AS product_name,
       category1 AS product_category_1, category2 AS product_category_2
FROM (SELECT DISTINCT * FROM lookup_requests) r
JOIN candidates c ON c.product_id = r.product_id
JOIN products p ON p.product_id = c.candidate_id
"""

LOOKUP_RESPONSES = f"""
WITH {CANDIDATE_CTES},
lists AS (
    SELECT c.product_id, list(candidate_id ORDER BY rank) AS ids,
           list(title ORDER BY rank) AS titles
    FROM candidates c JOIN products p ON p.product_id = c.candidate_id GROUP BY c.product_id)
SELECT request_id, requested_at, product_id,
       CASE WHEN product_id IS NULL THEN 'invalid'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'ok'
            ELSE 'unknown' END AS status,
       coalesce(ids, []) AS candidate_ids, coalesce(titles, []) AS product_names
FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN lists USING (product_id)
"""

CANDIDATE_LIST_CHANGES = f"""
WITH {CANDIDATE_CTES}, refreshed AS MATERIALIZED ({SIMILAR_UPDATED_PRODUCTS})
SELECT product_id, rank,
       CASE WHEN a.candidate_id IS NULL THEN 'insert'
            WHEN b.candidate_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       a.candidate_id AS old_candidate_id, b.candidate_id AS new_candidate_id
FROM candidates a FULL JOIN refreshed b USING (product_id, rank)
WHERE a.candidate_id IS DISTINCT FROM b.candidate_id
"""

CATEGORY_PRECISION = f"""
WITH {CANDIDATE_CTES}
SELECT coalesce(a.category1, '') AS category1, rank, count(*) AS pairs,
       count(*) FILTER (a.category3 = b.category3) AS matches,
       avg((a.category3 = b.category3)::INTEGER) AS match_rate, avg(score) AS mean_score
FROM candidates c
JOIN products a ON a.product_id = c.product_id AND a.category3 IS NOT NULL
JOIN products b ON b.product_id = c.candidate_id AND b.category3 IS NOT NULL
GROUP BY 1, 2
"""

EXPOSURE = f"""
WITH {CANDIDATE_CTES}, entries AS (FROM candidates WHERE score > 0)
SELECT product_id,
       (SELECT count(*) FROM entries e WHERE e.product_id = p.product_id) AS own_candidates,
       (SELECT count(*) FROM entries WHERE candidate_id = p.product_id) AS times_listed,
       (SELECT count(*) FROM entries WHERE candidate_id = p.product_id AND rank = 1) AS times_first,
       (SELECT count(*) FROM entries a
        JOIN entries b ON b.product_id = a.candidate_id AND b.candidate_id = a.product_id
        WHERE a.product_id = p.product_id) AS mutual
FROM products p
"""

# Requires CTEs named "candidates" and "bought".
RECOMMENDATION_CTES = """
recommended AS (
    SELECT customer_id,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)::INTEGER AS rank,
           product_id, score, sources
    FROM (SELECT customer_id, candidate_id AS product_id, sum(score) AS score, count(*) AS sources
          FROM bought JOIN candidates USING (product_id) WHERE score > 0 GROUP BY 1, 2)
    ANTI JOIN bought USING (customer_id, product_id)
    QUALIFY rank <= 10)
"""

CUSTOMER_RECOMMENDATIONS = f"""
WITH {CANDIDATE_CTES}, {CLEAN_TABLE_CTES},
bought AS (SELECT DISTINCT customer_id, stock_code AS product_id FROM clean),
{RECOMMENDATION_CTES}
SELECT * FROM recommended
"""

BACKTEST = f"""
WITH {CANDIDATE_CTES}, {CLEAN_TABLE_CTES},
sales AS (FROM clean JOIN products ON product_id = stock_code),
bought AS (SELECT DISTINCT customer_id, product_id FROM sales WHERE invoice_ts < '2024-10-01'),
targets AS (
    SELECT customer_id, product_id FROM sales SEMI JOIN bought USING (customer_id)
    WHERE invoice_ts < '2025-01-01'
    EXCEPT FROM bought),
{RECOMMENDATION_CTES},
outcomes AS (
    SELECT k, customer_id, count(*) AS wanted, count(*) FILTER (rank <= k) AS found
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM targets)
    LEFT JOIN recommended USING (customer_id, product_id)
    GROUP BY k, customer_id)
SELECT k::INTEGER AS k, count(customer_id) AS customers, coalesce(sum(found), 0)::BIGINT AS hits,
       avg((found > 0)::INTEGER) AS hit_rate, avg(found / wanted) AS mean_recall
FROM range(1, 11) cutoffs(k) LEFT JOIN outcomes USING (k) GROUP BY k
"""

CO_PURCHASES = f"""
WITH {CLEAN_TABLE_CTES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM (SELECT DISTINCT invoice_no, stock_code FROM clean
          WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL))
SELECT stock_code,
       row_number() OVER (
           PARTITION BY stock_code ORDER BY round(score, 9) DESC, candidate_code)::INTEGER AS rank,
       candidate_code, shared_baskets, score
FROM (SELECT a.stock_code, b.stock_code AS candidate_code, count(*) AS shared_baskets,
             count(*) / sqrt(a.baskets * b.baskets) AS score
      FROM members a JOIN members b ON a.invoice_no = b.invoice_no AND a.stock_code != b.stock_code
      GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets)
QUALIFY rank <= 10
"""
