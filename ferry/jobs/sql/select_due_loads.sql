WITH {manifest_lines},
wm AS (SELECT source_table, max(last_day) AS watermark FROM load_ledger
       WHERE status = 'loaded' AND last_day IS NOT NULL GROUP BY source_table)
SELECT n.source_table, w.watermark,
       CASE WHEN w.watermark IS NULL THEN 'initial' WHEN w.watermark >= DATE '2024-01-31' THEN 'skip' ELSE 'incremental' END AS mode,
       CASE WHEN w.watermark < DATE '2024-01-31' THEN CAST(w.watermark + INTERVAL 1 DAY AS DATE) END AS first_day,
       CASE WHEN w.watermark IS NULL OR w.watermark < DATE '2024-01-31' THEN DATE '2024-01-31' END AS last_day
FROM manifest_names n LEFT JOIN wm w USING (source_table)
WHERE n.manifest = 'full'
