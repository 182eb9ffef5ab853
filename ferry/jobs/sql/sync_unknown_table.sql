SELECT 'r20240116_0100' AS run_id, DATE '2024-01-16' AS run_date, source_table, {target} AS target_table,
       CAST(NULL AS VARCHAR) AS mode, 'missing_source' AS status, CAST(NULL AS DATE) AS first_day,
       CAST(NULL AS DATE) AS last_day, CAST(NULL AS BIGINT) AS rows_loaded, 'not listed by the source' AS error
FROM (SELECT 't_coupon_gone' AS source_table)
WHERE source_table NOT IN (SELECT table_name FROM src_catalog)
