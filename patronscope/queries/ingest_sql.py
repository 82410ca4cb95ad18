"""DuckDB SQL for the loading, cleaning and data quality queries."""

from patronscope.queries.inputs_sql import LINES, PURCHASES, nan_to_null

_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
_FIELD = '("(?:[^"]|"")*"|[^",]*),'

# Casting a BLOB to VARCHAR escapes special bytes, and ISO-8859-1 maps each byte to the code point of the same value.
_DELIVERIES = rf"""
    SELECT *, CASE WHEN file_id < max(file_id) OVER (PARTITION BY file_name) THEN 'superseded'
                   WHEN len(lines) = 0 THEN 'empty'
                   WHEN lines[1] <> '{_HEADER}' THEN 'bad_header'
                   ELSE 'loaded' END AS status
    FROM (SELECT file_id, file_name, octet_length(content) AS bytes,
                 list_filter(regexp_split_to_array(text, '\r?\n'), lambda line: line <> '') AS lines
          FROM (SELECT *, ('"' || replace(content::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$' AS text
                FROM transaction_files))"""

_RECORDS = rf"""
    SELECT *, regexp_full_match(line || ',', '(?:{_FIELD}){{8}}')
              AND (f[4] IS NULL OR regexp_full_match(f[4], '-?\d+') AND try_cast(f[4] AS INTEGER) IS NOT NULL)
              AND coalesce(regexp_full_match(f[6], '-?\d+(\.\d+)?'), true)
              AND coalesce(regexp_full_match(f[7], '-?\d+(\.\d+)?'), true) AS good
    FROM (SELECT *, list_transform(
                        regexp_extract_all(line || ',', '{_FIELD}', 1),
                        lambda v: nullif(if(v LIKE '"%', replace(v[2:-2], '""', '"'), v), '')) AS f
          FROM (SELECT file_id, file_name, unnest(lines[2:]) AS line FROM ({_DELIVERIES}) WHERE status = 'loaded'))"""

DELIVERED_RECORDS = f"""
    SELECT file_id, file_name, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           f[4]::INTEGER AS quantity, f[5] AS invoice_date, f[6]::DOUBLE AS unit_price, f[7]::DOUBLE AS customer_id,
           f[8] AS country
    FROM ({_RECORDS}) WHERE good"""

LOADED_RECORDS = f"SELECT * EXCLUDE (file_id) FROM ({DELIVERED_RECORDS})"

DELIVERY_AUDIT = f"""
    SELECT file_id, d.file_name, status, bytes,
           count(*) FILTER (WHERE good) AS good_records, count(*) FILTER (WHERE NOT good) AS bad_records
    FROM ({_DELIVERIES}) d LEFT JOIN ({_RECORDS}) USING (file_id)
    GROUP BY ALL"""

QUARANTINE = f"""
    SELECT file_id, file_name, line, 'bad_record' AS outcome FROM ({_RECORDS}) WHERE NOT good
    UNION ALL
    SELECT file_id, file_name, lines[1], status FROM ({_DELIVERIES}) WHERE status IN ('empty', 'bad_header')"""

QUALITY_FIGURES = f"""
    count(*) AS total_rows,
    count(*) FILTER (WHERE {nan_to_null("customer_id")} IS NULL) AS missing_customer_ids,
    count(*) FILTER (WHERE quantity < 0) AS negative_quantities,
    count(DISTINCT {nan_to_null("customer_id")}) AS unique_customers"""

DATA_SUMMARY = f"SELECT {QUALITY_FIGURES}, min(invoice_ts) AS date_min, max(invoice_ts) AS date_max FROM ({LINES})"

CLEAN_TRANSACTIONS = f"""
    SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
           amount::DOUBLE / 10000 AS total_price
    FROM ({PURCHASES})"""

CLEANING_COUNTS = f"""
    SELECT count(*) AS rows_in,
           count(*) FILTER (WHERE isfinite(customer_id) IS NOT TRUE) AS no_customer,
           count(*) FILTER (WHERE isfinite(customer_id) AND coalesce(quantity, 0) <= 0) AS not_positive,
           count(*) FILTER (WHERE isfinite(customer_id) AND quantity > 0 AND invoice_ts IS NULL) AS bad_date,
           count(*) FILTER (WHERE is_purchase) AS rows_out,
           count(*) FILTER (WHERE is_purchase AND amount IS NULL) AS no_price,
           count(*) FILTER (WHERE is_purchase AND invoice_no IS NULL) AS no_invoice
    FROM ({LINES})"""
