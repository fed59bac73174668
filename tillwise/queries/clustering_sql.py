"""DuckDB SQL for the non-iterative clustering queries that have a unique correct result."""

from tillwise.queries.similarity_sql import VALID_EMBEDDINGS

# Distance between the rows aliased "a" and "b".
EUCLIDEAN_DISTANCE = """
sqrt((a.r_scaled - b.r_scaled) ** 2 + (a.f_scaled - b.f_scaled) ** 2
     + (a.m_scaled - b.m_scaled) ** 2)
"""

LABEL_CTES = f"""
points AS (
    FROM customer_points WHERE isfinite(r_scaled) AND isfinite(f_scaled) AND isfinite(m_scaled)),
labelled AS (
    SELECT user_name, a.*, cluster_no, {EUCLIDEAN_DISTANCE} AS distance FROM points a, saved_centres b
    QUALIFY row_number() OVER (
        PARTITION BY user_name, customer_id ORDER BY distance, cluster_no) = 1)
"""

NEAREST_CENTRES = f"""
WITH {LABEL_CTES} SELECT user_name, customer_id, cluster_no, distance FROM labelled
"""

K_DISTANCES = f"""
WITH {LABEL_CTES}
SELECT a.customer_id, min({EUCLIDEAN_DISTANCE}, 5)[5] AS k_distance
FROM points a, points b GROUP BY a.customer_id
"""

CUSTOMER_SILHOUETTES = f"""
WITH {LABEL_CTES},
members AS (FROM labelled WHERE user_name = 'marketing'),
means AS (
    SELECT a.customer_id, a.cluster_no, b.cluster_no AS other, count(*) AS n,
           coalesce(avg({EUCLIDEAN_DISTANCE}) FILTER (a.customer_id != b.customer_id), 0) AS mean
    FROM members a, members b GROUP BY 1, 2, 3)
SELECT customer_id, cluster_no,
       max(mean) FILTER (other = cluster_no) AS own_distance,
       min(mean) FILTER (other != cluster_no) AS other_distance,
       first(other ORDER BY mean, other) FILTER (other != cluster_no) AS next_cluster,
       (other_distance - own_distance) * (max(n) FILTER (other = cluster_no) > 1)::INTEGER
           / greatest(own_distance, other_distance, 1e-300) AS silhouette
FROM means GROUP BY customer_id, cluster_no
"""

LABEL_SILHOUETTES = f"""
WITH usable AS MATERIALIZED (FROM ({VALID_EMBEDDINGS}) WHERE label IS NOT NULL),
means AS (
    SELECT a.vec_id, a.label, b.label AS other,
           avg(list_distance(a.v, b.v)) FILTER (a.vec_id != b.vec_id) AS mean
    FROM usable a, usable b GROUP BY 1, 2, 3),
scores AS (
    SELECT label, max(mean) FILTER (other = label) AS own,
           min(mean) FILTER (other != label) AS near,
           coalesce((near - own) / nullif(greatest(own, near), 0), 0) AS s
    FROM means GROUP BY vec_id, label),
overall AS (
    SELECT CASE WHEN count(DISTINCT label) BETWEEN 2 AND count(*) - 1 THEN avg(s) END FROM scores)
SELECT label, count(*) AS members, avg(s) + 0 * (FROM overall) AS label_silhouette,
       (FROM overall) AS silhouette_score
FROM scores GROUP BY label
"""

MODEL_AGREEMENT = f"""
WITH {LABEL_CTES},
cells AS (
    SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS n
    FROM labelled a JOIN labelled b USING (customer_id)
    GROUP BY a.user_name, b.user_name, a.cluster_no, b.cluster_no),
users AS (SELECT DISTINCT user_name FROM saved_centres),
together AS (
    SELECT user_a, user_b, coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS pairs
    FROM (FROM users a(user_a), users b(user_b)) LEFT JOIN cells USING (user_a, user_b)
    GROUP BY ALL),
counted AS (
    SELECT s.user_a, s.user_b, a.pairs AS together_a, b.pairs AS together_b,
           s.pairs AS together_both,
           a.pairs / (SELECT nullif(count(*) * (count(*) - 1) / 2, 0) FROM points) * b.pairs chance
    FROM together s
    JOIN together a ON a.user_a = s.user_a AND a.user_b = s.user_a
    JOIN together b ON b.user_a = s.user_b AND b.user_b = s.user_b
    WHERE s.user_a < s.user_b)
SELECT * EXCLUDE (chance),
       coalesce((together_both - chance) / nullif((together_a + together_b) / 2 - chance, 0), 1)
           AS adjusted_rand
FROM counted
"""
