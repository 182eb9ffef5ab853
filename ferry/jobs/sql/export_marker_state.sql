WITH s AS (SELECT source_table, bool_or(mode IS NOT NULL) AS has_mode, bool_or(status = 'loaded') AS has_load,
                  max(last_day) FILTER (WHERE status = 'loaded') AS watermark
           FROM load_ledger GROUP BY source_table)
SELECT source_table || '.hive' AS file_name, CASE WHEN has_load THEN '1' ELSE '0' END || chr(10) AS content FROM s WHERE has_mode
UNION ALL
SELECT source_table || '.date', strftime(watermark, '%Y-%m-%d') || chr(10) FROM s WHERE watermark IS NOT NULL
