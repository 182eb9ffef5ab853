WITH inc AS (SELECT DISTINCT run_id, source_table, first_day, last_day FROM load_ledger
             WHERE status = 'loaded' AND mode = 'incremental' AND first_day IS NOT NULL AND last_day IS NOT NULL),
d AS (SELECT run_id, source_table, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM inc)
SELECT source_table, day, count(DISTINCT run_id) AS loads, min(run_id) AS first_run, max(run_id) AS last_run
FROM d GROUP BY source_table, day HAVING count(DISTINCT run_id) >= 2
