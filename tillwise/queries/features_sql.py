"""DuckDB SQL for the feature queries. Names ending in ``_CTES`` are parts of a WITH clause."""

from tillwise.queries.invoices_sql import (
    CLEAN_FILE_CTES,
    CLEAN_TABLE_CTES,
    CLEANING_CTES,
    INVOICE_COLUMNS,
    RECORD_CTES,
)

MEASURES = ("recency", "frequency", "monetary")

# Min-max scales the log-transformed measures over a window named "peers".
SCALED_LOGS = ", ".join(f"""(ln(1 + {m}) - min(ln(1 + {m})) OVER peers)
        / coalesce(nullif(max(ln(1 + {m})) OVER peers - min(ln(1 + {m})) OVER peers, 0), 1)
        AS {m}_log_scaled""" for m in MEASURES)

# Requires a CTE named "clean".
FEATURE_CTES = f"""
kept AS (FROM clean WHERE invoice_ts IS NULL OR invoice_ts <= TIMESTAMP '2025-01-01'),
totals AS (
    SELECT customer_id, max(invoice_ts) AS last_purchase, count(invoice_no) AS frequency,
           fsum(order_amount) AS monetary
    FROM kept GROUP BY customer_id),
measures AS (
    SELECT customer_id,
           floor(epoch(TIMESTAMP '2025-01-01' - last_purchase) / 86400)::BIGINT + 1 AS recency,
           frequency, monetary
    FROM totals),
logs AS (
    SELECT *, ln(1 + recency) AS recency_log, ln(1 + frequency) AS frequency_log,
           ln(1 + monetary) AS monetary_log
    FROM measures),
features AS (SELECT *, {SCALED_LOGS} FROM logs WINDOW peers AS ())
"""

TABLE_FEATURE_CTES = f"{CLEAN_TABLE_CTES}, {FEATURE_CTES}"

CUSTOMER_TOTALS = f"WITH {TABLE_FEATURE_CTES} SELECT * FROM totals"

CUSTOMER_MEASURES = f"WITH {TABLE_FEATURE_CTES} SELECT * FROM measures"

LOG_MEASURES = f"WITH {TABLE_FEATURE_CTES} SELECT * FROM logs"

CUSTOMER_FEATURES = f"WITH {TABLE_FEATURE_CTES} SELECT * FROM features"

FEATURES_FROM_FILES = f"WITH {CLEAN_FILE_CTES}, {FEATURE_CTES} SELECT * FROM features"

MERGED_FEATURES = f"""
WITH {RECORD_CTES},
lines AS (SELECT {INVOICE_COLUMNS} FROM invoice_lines UNION ALL SELECT {INVOICE_COLUMNS} FROM records),
{CLEANING_CTES}, {FEATURE_CTES}
SELECT * FROM features
"""

FEATURE_POINTS = f"""
WITH {TABLE_FEATURE_CTES}
SELECT customer_id, recency_log_scaled, frequency_log_scaled, monetary_log_scaled
FROM features WHERE recency IS NOT NULL
"""

_MIN_MAX_EXPRS = ", ".join(
    f"({m} - min({m}) OVER ()) / coalesce(nullif(max({m}) OVER () - min({m}) OVER (), 0), 1)"
    f" AS {m}_scaled"
    for m in MEASURES
)

MIN_MAX_MEASURES = f"WITH {TABLE_FEATURE_CTES} SELECT *, {_MIN_MAX_EXPRS} FROM measures"

_Z_SCORE_EXPRS = ", ".join(
    f"""CASE WHEN max({m}_log) OVER () = min({m}_log) OVER () THEN 0 * {m}_log
        ELSE ({m}_log - avg({m}_log) OVER ()) / stddev_pop({m}_log) OVER () END AS {m}_z"""
    for m in MEASURES
)

Z_SCORES = f"WITH {TABLE_FEATURE_CTES} SELECT customer_id, {_Z_SCORE_EXPRS} FROM logs"

_UNPIVOTED_FEATURES = " UNION ALL ".join(
    f"SELECT '{m}{suffix}' AS feature, {m}{suffix}::DOUBLE AS x FROM features"
    f" UNION ALL SELECT '{m}{suffix}', NULL"
    for m in MEASURES
    for suffix in ("", "_log", "_log_scaled")
)

DISTRIBUTION_PROFILE = f"""
WITH {TABLE_FEATURE_CTES},
cells AS (SELECT *, x - avg(x) OVER (PARTITION BY feature) AS d FROM ({_UNPIVOTED_FEATURES}))
SELECT feature, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS deviation,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
       CASE WHEN max(x) > min(x) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skew
FROM cells GROUP BY feature
"""

QUINTILE_SCORES = f"""
WITH {TABLE_FEATURE_CTES}
SELECT customer_id,
       CASE WHEN recency IS NOT NULL
            THEN 1 + 5 * (rank() OVER (ORDER BY recency DESC NULLS LAST) - 1)
                     // count(recency) OVER () END::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(monetary, 4)) - 1) // count(*) OVER ())::INTEGER
           AS m_score
FROM measures
"""

MONTHLY_SNAPSHOTS = f"""
WITH {CLEAN_TABLE_CTES},
snapshots AS (
    SELECT start::DATE AS as_of, customer_id,
           floor(epoch(start - max(invoice_ts)) / 86400)::BIGINT + 1 AS recency,
           count(invoice_no) AS frequency, fsum(order_amount) AS monetary
    FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) m(start)
    JOIN clean ON invoice_ts <= start
    GROUP BY start, customer_id)
SELECT *, {SCALED_LOGS} FROM snapshots WINDOW peers AS (PARTITION BY as_of)
"""
