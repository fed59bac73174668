"""DuckDB SQL for the similarity queries.

These queries compare all pairs, so they are only suitable for small tables. Names ending in
``_CTES`` are parts of a WITH RECURSIVE clause.
"""

from tillwise.queries.catalog_sql import UPDATED_CATALOG
from tillwise.queries.features_sql import CUSTOMER_FEATURES
from tillwise.queries.text_sql import (
    CORPUS_LINES,
    PRODUCT_TERM_CTES,
    TERM_CTES,
    TERM_VOCABULARY,
    TFIDF_CTES,
    L2_NORMALIZED_WEIGHT,
)

# Requires a CTE named "weights".
COSINE_CTES = """
cosines AS (
    SELECT a.product_id, b.product_id AS candidate_id, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b ON a.term = b.term AND a.product_id != b.product_id
    GROUP BY ALL)
"""

RANK = """
row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, candidate_id)::INTEGER
"""

# Requires CTEs named "listings" and "cosines".
PADDED_CANDIDATE_LISTS = f"""
SELECT product_id, {RANK} AS rank, candidate_id, score
FROM (SELECT a.product_id, b.product_id AS candidate_id, coalesce(score, 0) AS score
      FROM listings a JOIN listings b ON a.product_id != b.product_id
      LEFT JOIN cosines c ON c.product_id = a.product_id AND c.candidate_id = b.product_id)
QUALIFY rank <= 10
"""

SIMILAR_PRODUCTS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES}, {TFIDF_CTES}, {COSINE_CTES} {PADDED_CANDIDATE_LISTS}
"""

SIMILAR_UPDATED_PRODUCTS = f"""
WITH RECURSIVE listings AS (FROM ({UPDATED_CATALOG})), {TERM_CTES}, {TFIDF_CTES}, {COSINE_CTES}
{PADDED_CANDIDATE_LISTS}
"""

SIMILAR_BY_COUNTS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES},
weights AS (SELECT product_id, term, {L2_NORMALIZED_WEIGHT} FROM (SELECT *, term_count AS raw FROM counts)),
{COSINE_CTES} {PADDED_CANDIDATE_LISTS}
"""

SIMILAR_WITHOUT_COMMON_TERMS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES},
weights AS (
    SELECT product_id, term, {L2_NORMALIZED_WEIGHT}
    FROM (SELECT *, term_count * idf AS raw FROM counts JOIN vocabulary USING (term)
          WHERE df <= 1000 AND 20 * df <= (SELECT count(*) FROM listings))),
{COSINE_CTES}
SELECT product_id, {RANK} AS rank, candidate_id, score FROM cosines QUALIFY rank <= 10
"""

_RANK_COLUMNS = ", ".join(
    f"max(candidate_id) FILTER (rank = {rank}) AS candidate_{rank}"
    for rank in range(1, 11)
)

WIDE_CANDIDATES = f"""
SELECT product_id, {_RANK_COLUMNS}
FROM products LEFT JOIN ({SIMILAR_PRODUCTS}) USING (product_id) GROUP BY product_id
"""

NEW_PRODUCT_CANDIDATES = f"""
WITH RECURSIVE newcomers AS (FROM ({UPDATED_CATALOG}) ANTI JOIN products USING (product_id)),
listings AS (FROM (FROM products UNION ALL BY NAME FROM newcomers)), {TERM_CTES},
weights AS (
    SELECT product_id, term, {L2_NORMALIZED_WEIGHT}
    FROM (SELECT *, term_count * idf AS raw FROM counts JOIN ({TERM_VOCABULARY}) USING (term))),
{COSINE_CTES}
SELECT product_id, {RANK} AS rank, candidate_id, score
FROM (SELECT a.product_id, b.product_id AS candidate_id, coalesce(score, 0) AS score
      FROM newcomers a JOIN products b ON a.product_id != b.product_id
      LEFT JOIN cosines c ON c.product_id = a.product_id AND c.candidate_id = b.product_id)
QUALIFY rank <= 10
"""

COSINE_PAIRS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES}, {TFIDF_CTES}, {COSINE_CTES}
SELECT product_id, candidate_id AS other_id, score
FROM cosines WHERE product_id < candidate_id AND round(score, 9) >= 0.5
"""

JACCARD_PAIRS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES},
sets AS (SELECT product_id, term, count(*) OVER (PARTITION BY product_id) AS n FROM counts)
SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_terms,
       count(*) / (a.n + b.n - count(*)) AS score
FROM sets a JOIN sets b ON a.term = b.term AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING score >= 0.5
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES}, {TFIDF_CTES}, {COSINE_CTES},
links AS MATERIALIZED (FROM cosines WHERE round(score, 9) >= 0.8),
reached(product_id, member) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT r.product_id, l.candidate_id FROM reached r JOIN links l ON l.product_id = r.member)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
"""

SUGGESTED_CATEGORIES = f"""
WITH RECURSIVE {PRODUCT_TERM_CTES}, {TFIDF_CTES}, {COSINE_CTES},
votes AS (
    FROM cosines
    JOIN (SELECT product_id AS candidate_id, category3 FROM products WHERE category3 IS NOT NULL)
    USING (candidate_id)
    QUALIFY {RANK} <= 10),
outcomes AS (
    SELECT product_id, category3 AS suggested_category,
           sum(score) / sum(sum(score)) OVER (PARTITION BY product_id) AS confidence,
           sum(count(*)) OVER (PARTITION BY product_id) AS voters
    FROM votes GROUP BY product_id, category3
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY round(sum(score), 9) DESC, category3) = 1)
SELECT product_id, suggested_category, confidence, coalesce(voters, 0)::INTEGER AS voters
FROM products LEFT JOIN outcomes USING (product_id) WHERE category3 IS NULL
"""

PREPROCESS_OUTPUT_SIZES = f"""
SELECT 'features' AS output_name, count(*) AS row_count,
       7 * count(*) + 3 * count(recency) AS value_count
FROM ({CUSTOMER_FEATURES})
UNION ALL SELECT 'corpus', count(*), count(nullif(line, '')) FROM ({CORPUS_LINES})
UNION ALL SELECT 'candidates', count(*), count(*) * least(10, count(*) - 1) FROM products
"""

VALID_EMBEDDINGS = """
SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
"""

NEAREST_EMBEDDINGS = f"""
WITH usable AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM ({VALID_EMBEDDINGS}))
SELECT product_id AS vec_id, {RANK} AS rank, candidate_id, score
FROM (SELECT a.vec_id AS product_id, b.vec_id AS candidate_id,
             coalesce(list_dot_product(a.v, b.v) / nullif(a.norm * b.norm, 0), 0) AS score
      FROM usable a JOIN usable b ON a.vec_id != b.vec_id)
QUALIFY rank <= 10
"""
