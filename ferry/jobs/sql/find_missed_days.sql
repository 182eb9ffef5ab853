WITH loaded AS (SELECT * FROM load_ledger WHERE status = 'loaded'),
first_init AS (SELECT source_table, last_day AS init_day FROM loaded WHERE mode = 'initial' AND last_day IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY run_date, run_id, last_day) = 1),
b AS (SELECT source_table, max(last_day) AS watermark, max(last_day) FILTER (WHERE mode = 'initial') AS init_through
      FROM loaded GROUP BY source_table),
cand AS (SELECT f.source_table, b.init_through,
                CAST(unnest(generate_series(f.init_day + INTERVAL 1 DAY, b.watermark, INTERVAL 1 DAY)) AS DATE) AS day
         FROM first_init f JOIN b USING (source_table) WHERE f.init_day < b.watermark),
cov AS (SELECT DISTINCT source_table, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
        FROM loaded WHERE mode = 'incremental' AND first_day IS NOT NULL AND last_day IS NOT NULL)
SELECT c.source_table, c.day FROM cand c
WHERE c.day > c.init_through AND NOT EXISTS (SELECT 1 FROM cov WHERE cov.source_table = c.source_table AND cov.day = c.day)
