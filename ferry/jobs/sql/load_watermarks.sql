SELECT source_table, max(last_day) AS watermark, count(DISTINCT run_id) AS successful_runs
FROM load_ledger WHERE status = 'loaded'
GROUP BY source_table
