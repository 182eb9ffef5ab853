WITH {manifest_lines}, {source_times},
n AS (SELECT source_table, source_table IN (SELECT table_name FROM src_catalog) AS listed
      FROM manifest_names WHERE manifest = 'daily'),
runs(run_seq, run_date, mode, first_day, last_day) AS (VALUES
    (1, DATE '2024-01-16', 'initial', NULL, DATE '2024-01-15'),
    (2, DATE '2024-01-17', 'incremental', DATE '2024-01-16', DATE '2024-01-16'),
    (3, DATE '2024-01-17', 'skip', NULL, NULL),
    (4, DATE '2024-01-20', 'incremental', DATE '2024-01-17', DATE '2024-01-19')),
p AS (SELECT CAST(r.run_seq AS INTEGER) AS run_seq, r.run_date, n.source_table, n.listed,
             CASE WHEN n.listed THEN r.mode END AS mode,
             CASE WHEN NOT n.listed THEN 'missing_source' WHEN r.mode = 'skip' THEN 'already_loaded' ELSE 'loaded' END AS status,
             CASE WHEN n.listed THEN CAST(r.first_day AS DATE) END AS first_day,
             CASE WHEN n.listed THEN CAST(r.last_day AS DATE) END AS last_day
      FROM runs r, n)
SELECT run_seq, run_date, source_table, {target} AS target_table, mode, status, first_day, last_day,
       CASE WHEN status = 'loaded' THEN
           (SELECT count(*) FROM source_times s WHERE s.source_table = p.source_table
                AND s.ctime < CAST(p.run_date AS TIMESTAMP)
                AND (p.first_day IS NULL OR s.ctime >= CAST(p.first_day AS TIMESTAMP))) END AS rows_loaded
FROM p
