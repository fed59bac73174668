"""DuckDB SQL for the catalogue queries."""

PRUNED_CATALOG = "SELECT product_id, title, category1, category2 FROM products"

NUMBERED_IDS = """
SELECT row_number() OVER (ORDER BY product_id) AS row_index, product_id FROM products
"""

INDEXED_EXPORT = """
SELECT row_number() OVER (ORDER BY product_id) - 1 AS row_index, product_id,
       nullif(title, '') AS title, nullif(category1, '') AS category1,
       nullif(category2, '') AS category2
FROM products
"""

UPDATED_CATALOG = """
SELECT *, NULL::BIGINT AS change_id FROM products ANTI JOIN product_changes USING (product_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_deleted) FROM product_changes
QUALIFY NOT is_deleted
    AND row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
"""
