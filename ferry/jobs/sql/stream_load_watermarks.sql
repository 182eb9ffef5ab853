SELECT source_table, max(last_day) AS watermark, count(DISTINCT run_id) AS loads
FROM load_ledger WHERE status = 'loaded' AND last_day IS NOT NULL
GROUP BY source_table
