"""DuckDB SQL for the invoice queries. Names ending in ``_CTES`` are parts of a WITH clause."""

INVOICE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id"

INVOICE_TS = """
CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}')
     THEN try_strptime(invoice_date, '%m/%d/%y %H:%M') END
"""

IS_VALID_SALE = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)"

CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

FIELD_VALUES = f"""
list_transform(
    list_transform(
        regexp_extract_all(raw || ',', '({CSV_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END),
    lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN f END)
"""

RECORD_CTES = rf"""
file_lines AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(
            array_to_string(
                list_transform(regexp_extract_all(hex(content), '..'),
                               lambda byte: chr(('0x' || byte)::INTEGER)), ''),
            '\r?\n'),
        lambda line: line != '') AS lines
    FROM invoice_files),
split AS (
    SELECT file_id, {FIELD_VALUES} AS f,
           regexp_full_match(raw, '{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{6}}') AS seven_fields
    FROM (SELECT file_id, unnest(lines[2:]) AS raw FROM file_lines)),
checked AS (
    SELECT file_id, f,
           seven_fields
           AND regexp_full_match(coalesce(f[2], '0'), '-?[0-9]{{1,18}}')
           AND regexp_full_match(coalesce(f[4], '0'), '-?[0-9]{{1,18}}')
           AND regexp_full_match(coalesce(f[6], '0'), '-?[0-9]{{1,18}}(\.[0-9]+)?') AS good_amounts,
           good_amounts
           AND regexp_full_match(coalesce(f[7], '0'), '-?[0-9]{{1,18}}(\.[0-9]+)?') AS good
    FROM split),
records AS (
    SELECT file_id, f[1] AS invoice_no, f[2]::BIGINT AS stock_code, f[3] AS description,
           f[4]::BIGINT AS quantity, f[5] AS invoice_date, f[6]::DOUBLE AS unit_price,
           split_part(f[7], '.', 1)::BIGINT AS customer_id
    FROM checked WHERE good)
"""

# Requires a CTE named "lines".
CLEANING_CTES = f"""
clean AS (
    SELECT invoice_no, stock_code, description, quantity, {INVOICE_TS} AS invoice_ts, unit_price,
           customer_id, quantity * unit_price AS order_amount
    FROM (SELECT DISTINCT {INVOICE_COLUMNS} FROM lines)
    WHERE {IS_VALID_SALE} AND (invoice_date IS NULL OR invoice_ts IS NOT NULL))
"""

CLEAN_TABLE_CTES = f"lines AS (FROM invoice_lines), {CLEANING_CTES}"

CLEAN_FILE_CTES = f"{RECORD_CTES}, lines AS (FROM records), {CLEANING_CTES}"

ACCEPTED_RECORDS = f"WITH {RECORD_CTES} SELECT * FROM records"

CUSTOMER_ID_FORMATS = f"""
WITH {RECORD_CTES}
SELECT f[7] AS written_id, count(*) AS line_count,
       try_cast(trunc(try_cast(f[7] AS DECIMAL(38, 18))) AS BIGINT) AS customer_id
FROM checked WHERE good_amounts GROUP BY f[7]
"""

FILE_AUDIT = f"""
WITH {RECORD_CTES},
dated AS (SELECT file_id, invoice_date, {INVOICE_TS} AS ts FROM records)
SELECT file_id,
       (SELECT count(*) FROM checked c WHERE c.file_id = i.file_id AND good) AS accepted,
       (SELECT count(*) FROM checked c WHERE c.file_id = i.file_id AND NOT good) AS malformed,
       (SELECT count(invoice_date) - count(ts) FROM dated d WHERE d.file_id = i.file_id) bad_dates,
       (SELECT min(ts) FROM dated d WHERE d.file_id = i.file_id) AS first_ts,
       (SELECT max(ts) FROM dated d WHERE d.file_id = i.file_id) AS last_ts,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM invoice_files i
"""

CLEAN_LINES = f"WITH {CLEAN_TABLE_CTES} SELECT * FROM clean"

CLEAN_FILE_LINES = f"WITH {CLEAN_FILE_CTES} SELECT * FROM clean"

REJECT_REPORT = f"""
WITH judged AS (
    SELECT customer_id, CASE
        WHEN row_number() OVER (PARTITION BY {INVOICE_COLUMNS}) > 1 THEN 'duplicate'
        WHEN invoice_date IS NOT NULL AND ts IS NULL THEN 'bad_date'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price IS NULL OR NOT isfinite(unit_price) OR unit_price <= 0 THEN 'bad_price'
        WHEN ts > TIMESTAMP '2025-01-01' THEN 'future_date'
        ELSE 'kept' END AS verdict
    FROM (SELECT *, {INVOICE_TS} AS ts FROM invoice_lines))
SELECT reason, count(verdict) AS line_count, count(DISTINCT customer_id) AS customers
FROM unnest(['duplicate', 'bad_date', 'no_customer', 'bad_quantity', 'bad_price', 'future_date',
             'kept']) AS reasons(reason)
LEFT JOIN judged ON verdict = reason
GROUP BY reason
"""

DISTINCT_LINES = "SELECT DISTINCT * FROM invoice_lines"

VALID_LINES = f"SELECT * FROM invoice_lines WHERE {IS_VALID_SALE}"

TIMESTAMPED_LINES = f"SELECT *, {INVOICE_TS} AS invoice_ts FROM invoice_lines"

LINE_AMOUNTS = "SELECT *, quantity * unit_price AS order_amount FROM invoice_lines"

LINE_COUNTS_BY_RECENCY = f"""
SELECT floor(epoch(TIMESTAMP '2025-01-01' - invoice_ts) / 86400)::BIGINT + 1 AS recency,
       count(*) AS line_count
FROM ({TIMESTAMPED_LINES}) WHERE invoice_ts IS NOT NULL GROUP BY recency
"""
