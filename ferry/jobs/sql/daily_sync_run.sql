WITH {manifest_lines}, {source_times},
n AS (SELECT source_table, source_table IN (SELECT table_name FROM src_catalog) AS listed
      FROM manifest_names WHERE manifest = 'daily'),
wm AS (SELECT source_table, max(last_day) AS watermark FROM load_ledger
       WHERE status = 'loaded' AND last_day IS NOT NULL GROUP BY source_table),
p AS (SELECT n.source_table, n.listed,
             CASE WHEN NOT n.listed THEN NULL WHEN w.watermark IS NULL THEN 'initial'
                  WHEN w.watermark >= DATE '2024-02-01' THEN 'skip' ELSE 'incremental' END AS mode,
             w.watermark
      FROM n LEFT JOIN wm w USING (source_table))
SELECT 'r20240202_0100' AS run_id, DATE '2024-02-02' AS run_date, source_table, {target} AS target_table, mode,
       CASE WHEN NOT listed THEN 'missing_source' WHEN mode = 'skip' THEN 'already_loaded' ELSE 'loaded' END AS status,
       CASE WHEN mode = 'incremental' THEN CAST(watermark + INTERVAL 1 DAY AS DATE) END AS first_day,
       CASE WHEN mode IN ('initial', 'incremental') THEN DATE '2024-02-01' END AS last_day,
       CASE WHEN mode IN ('initial', 'incremental') THEN
           (SELECT count(*) FROM source_times s WHERE s.source_table = p.source_table
                AND s.ctime < TIMESTAMP '2024-02-02 00:00:00'
                AND (p.mode = 'initial' OR s.ctime >= CAST(p.watermark + INTERVAL 1 DAY AS TIMESTAMP))) END AS rows_loaded,
       CASE WHEN NOT listed THEN 'not listed by the source' END AS error
FROM p
