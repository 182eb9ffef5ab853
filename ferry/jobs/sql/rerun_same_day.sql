WITH {manifest_lines},
n AS (SELECT source_table, source_table IN (SELECT table_name FROM src_catalog) AS listed
      FROM manifest_names WHERE manifest = 'daily')
SELECT DATE '2024-01-17' AS run_date, source_table, {target} AS target_table,
       CASE WHEN listed THEN 'skip' END AS mode,
       CASE WHEN listed THEN 'already_loaded' ELSE 'missing_source' END AS status,
       CAST(NULL AS DATE) AS first_day, CAST(NULL AS DATE) AS last_day, CAST(NULL AS BIGINT) AS rows_loaded
FROM n
