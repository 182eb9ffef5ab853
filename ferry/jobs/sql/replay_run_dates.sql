WITH {manifest_lines}, {source_times},
n AS (SELECT source_table FROM manifest_names WHERE manifest = 'hourly'),
runs AS (SELECT CAST(unnest(generate_series(DATE '2024-01-16', DATE '2024-02-06', INTERVAL 1 DAY)) AS DATE) AS run_date),
plan AS (
    SELECT r.run_date, n.source_table,
           CASE WHEN r.run_date = DATE '2024-01-16' THEN 'initial' ELSE 'incremental' END AS mode,
           CASE WHEN r.run_date > DATE '2024-01-16' THEN CAST(r.run_date - INTERVAL 1 DAY AS DATE) END AS first_day,
           CAST(r.run_date - INTERVAL 1 DAY AS DATE) AS last_day
    FROM runs r, n
)
SELECT p.run_date, p.source_table, {target} AS target_table, p.mode, 'loaded' AS status, p.first_day, p.last_day,
       (SELECT count(*) FROM source_times s WHERE s.source_table = p.source_table
            AND s.ctime < CAST(p.run_date AS TIMESTAMP)
            AND (p.first_day IS NULL OR s.ctime >= CAST(p.first_day AS TIMESTAMP))) AS rows_loaded
FROM plan p
