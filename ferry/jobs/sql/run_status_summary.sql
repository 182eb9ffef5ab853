WITH d AS (SELECT DISTINCT * FROM load_ledger)
SELECT run_id, min(run_date) AS run_date, count(DISTINCT source_table) AS tables,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'already_loaded') AS already_loaded,
       count(*) FILTER (WHERE status IN ('load_failed', 'create_failed', 'source_error')) AS failed,
       count(*) FILTER (WHERE status = 'missing_source') AS missing,
       CAST(coalesce(sum(rows_loaded) FILTER (WHERE status = 'loaded'), 0) AS BIGINT) AS rows_loaded
FROM d GROUP BY run_id
