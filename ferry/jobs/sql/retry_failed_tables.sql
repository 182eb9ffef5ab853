WITH latest AS (SELECT source_table, run_id AS last_run, status AS last_status FROM load_ledger
                QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY run_id DESC, status DESC) = 1),
wm AS (SELECT source_table, max(last_day) FILTER (WHERE status = 'loaded') AS watermark FROM load_ledger GROUP BY source_table)
SELECT l.source_table, l.last_run, l.last_status, w.watermark,
       CASE WHEN w.watermark IS NULL THEN 'initial' ELSE 'incremental' END AS mode,
       CAST(w.watermark + INTERVAL 1 DAY AS DATE) AS first_day, DATE '2024-02-01' AS last_day
FROM latest l JOIN wm w USING (source_table)
WHERE l.last_status IN ('load_failed', 'create_failed', 'source_error')
