WITH w AS (SELECT source_table, max(last_day) FILTER (WHERE status = 'loaded') AS watermark FROM load_ledger GROUP BY source_table),
l AS (SELECT source_table, run_id AS last_run, status AS last_status FROM load_ledger
      QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY run_date DESC, run_id DESC, status DESC) = 1)
SELECT w.source_table, w.watermark,
       CAST(CASE WHEN w.watermark IS NOT NULL THEN greatest(DATE '2024-01-31' - w.watermark, 0) END AS INTEGER) AS lag_days,
       l.last_run, l.last_status
FROM w JOIN l USING (source_table)
