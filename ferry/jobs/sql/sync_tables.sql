WITH {manifest_lines}, {source_times},
n AS (SELECT source_table, source_table IN (SELECT table_name FROM src_catalog) AS listed
      FROM manifest_names WHERE manifest = 'daily'),
c AS (SELECT source_table, count(*) AS rows FROM source_times WHERE ctime < TIMESTAMP '2024-01-16 00:00:00' GROUP BY source_table)
SELECT 'r20240116_0100' AS run_id, DATE '2024-01-16' AS run_date, n.source_table, {target} AS target_table,
       CASE WHEN listed THEN 'initial' END AS mode,
       CASE WHEN listed THEN 'loaded' ELSE 'missing_source' END AS status,
       CAST(NULL AS DATE) AS first_day,
       CASE WHEN listed THEN DATE '2024-01-15' END AS last_day,
       CASE WHEN listed THEN coalesce(c.rows, 0) END AS rows_loaded,
       CASE WHEN NOT listed THEN 'not listed by the source' END AS error
FROM n LEFT JOIN c USING (source_table)
