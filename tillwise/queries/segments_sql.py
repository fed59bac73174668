"""DuckDB SQL for the segment reports. Names ending in ``_CTES`` are parts of a WITH clause."""

from tillwise.queries.clustering_sql import LABEL_CTES
from tillwise.queries.features_sql import (
    MEASURES,
    MERGED_FEATURES,
    MONTHLY_SNAPSHOTS,
    TABLE_FEATURE_CTES,
)
from tillwise.queries.invoices_sql import CLEANING_CTES, INVOICE_COLUMNS, RECORD_CTES

_RESCALED_EXPRS = ", ".join(
    f"""coalesce((ln(1 + {m}) - (SELECT min(ln(1 + {m})) FROM fitted))
                 / (SELECT nullif(max(ln(1 + {m})) - min(ln(1 + {m})), 0) FROM fitted),
                 0) AS {m[0]}""" for m in MEASURES
)

# Assigns clusters to rows of the "states" CTE, scaled using the ranges in the "fitted" CTE.
SEGMENT_CTES = f"""
segments AS (
    SELECT s.*, coalesce(cluster_no, -1) AS cluster_no
    FROM (SELECT *, {_RESCALED_EXPRS} FROM states) s
    LEFT JOIN (FROM saved_centres WHERE user_name = 'crm') ON recency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY moment, customer_id
        ORDER BY (r - r_scaled) ** 2 + (f - f_scaled) ** 2 + (m - m_scaled) ** 2, cluster_no) = 1)
"""

CURRENT_SEGMENT_CTES = f"""
{TABLE_FEATURE_CTES}, fitted AS (FROM measures),
states AS (SELECT *, 'now' AS moment FROM measures), {SEGMENT_CTES}
"""

SEGMENT_SIZES = f"""
WITH {LABEL_CTES}
SELECT user_name, cluster_no, count(*) AS customers
FROM labelled GROUP BY ALL
"""

SEGMENT_PROFILES = f"""
WITH {CURRENT_SEGMENT_CTES}
SELECT cluster_no, count(*) AS customers, median(recency::DOUBLE) AS median_recency,
       median(frequency::DOUBLE) AS median_frequency, median(monetary) AS median_monetary,
       fsum(monetary) AS revenue, fsum(monetary) / sum(fsum(monetary)) OVER () AS revenue_share
FROM segments GROUP BY cluster_no
"""

SEGMENT_TOP_PRODUCTS = f"""
WITH {CURRENT_SEGMENT_CTES}
SELECT cluster_no,
       row_number() OVER (
           PARTITION BY cluster_no ORDER BY round(revenue, 4) DESC, stock_code)::INTEGER AS rank,
       stock_code, title, revenue, buyers
FROM (SELECT cluster_no, stock_code, fsum(order_amount) AS revenue,
             count(DISTINCT customer_id) AS buyers
      FROM kept JOIN segments USING (customer_id) WHERE stock_code IS NOT NULL GROUP BY ALL)
LEFT JOIN products ON product_id = stock_code
QUALIFY rank <= 10
"""

SEGMENT_MIGRATION = f"""
WITH {TABLE_FEATURE_CTES},
fitted AS (
    SELECT customer_id,
           floor(epoch(TIMESTAMP '2024-07-01' - max(invoice_ts)) / 86400)::BIGINT + 1 AS recency,
           count(invoice_no) AS frequency, fsum(order_amount) AS monetary
    FROM kept WHERE invoice_ts IS NULL OR invoice_ts <= '2024-07-01' GROUP BY customer_id),
states AS (SELECT *, 'then' AS moment FROM fitted UNION ALL SELECT *, 'now' FROM measures),
{SEGMENT_CTES},
added AS (
    SELECT customer_id, fsum(order_amount) AS amount
    FROM kept WHERE invoice_ts > '2024-07-01' GROUP BY customer_id)
SELECT coalesce(a.cluster_no, -1) AS from_cluster, b.cluster_no AS to_cluster,
       count(*) AS customers, coalesce(fsum(amount), 0) AS added_revenue
FROM (FROM segments WHERE moment = 'now') b
LEFT JOIN (FROM segments WHERE moment = 'then') a USING (customer_id)
LEFT JOIN added USING (customer_id)
GROUP BY 1, 2
"""

REASSIGNED_CUSTOMERS = f"""
WITH {TABLE_FEATURE_CTES}, fitted AS (FROM measures),
states AS (
    SELECT *, 'then' AS moment FROM fitted
    UNION ALL SELECT customer_id, recency, frequency, monetary, 'now' FROM ({MERGED_FEATURES})),
{SEGMENT_CTES},
touched AS (
    WITH {RECORD_CTES},
    lines AS (SELECT {INVOICE_COLUMNS} FROM records EXCEPT SELECT {INVOICE_COLUMNS} FROM invoice_lines),
    {CLEANING_CTES}
    SELECT customer_id FROM clean WHERE invoice_ts IS NULL OR invoice_ts <= '2025-01-01')
SELECT customer_id, b.recency, b.frequency, b.monetary, a.cluster_no AS previous_cluster,
       b.cluster_no
FROM (FROM segments WHERE moment = 'now') b
LEFT JOIN (FROM segments WHERE moment = 'then') a USING (customer_id)
SEMI JOIN touched USING (customer_id)
"""

_DRIFT_EXPRS = ", ".join(
    f"""(SELECT max(abs(gap)) FROM (
            SELECT sum(step) OVER (ORDER BY x) AS gap
            FROM (SELECT {m} AS x, 1 / count(*) OVER () AS step FROM states WHERE moment = as_of
                  UNION ALL SELECT {m}, -1 / count(*) OVER () FROM fitted))) AS {m}_shift"""
    for m in MEASURES
)

_IN_FITTED_RANGE = " AND ".join(
    f"{m} BETWEEN (SELECT min({m}) FROM fitted) AND (SELECT max({m}) FROM fitted)"
    for m in MEASURES
)

MONTHLY_DRIFT = f"""
WITH states AS MATERIALIZED (
    SELECT as_of AS moment, customer_id, recency, frequency, round(monetary, 4) AS monetary
    FROM ({MONTHLY_SNAPSHOTS}) WHERE as_of >= '2024-01-01'),
fitted AS (FROM states WHERE moment = '2024-01-01'),
costs AS (
    SELECT moment, {_IN_FITTED_RANGE} AS inside,
           (SELECT min((r - r_scaled) ** 2 + (f - f_scaled) ** 2 + (m - m_scaled) ** 2)
            FROM saved_centres WHERE user_name = 'crm') AS squared
    FROM (SELECT *, {_RESCALED_EXPRS} FROM states)),
months AS (
    SELECT moment AS as_of, count(*) AS customers, count(*) FILTER (NOT inside) AS out_of_range,
           avg(squared) AS mean_cost
    FROM costs GROUP BY moment)
SELECT as_of, customers, out_of_range, {_DRIFT_EXPRS}, mean_cost,
       mean_cost / (SELECT nullif(mean_cost, 0) FROM months WHERE as_of = '2024-01-01')
           AS cost_ratio
FROM months WHERE as_of > '2024-01-01' AND EXISTS (FROM fitted)
"""
