WITH {markers}
SELECT source_table,
       CASE WHEN NOT created THEN 'initial' WHEN watermark IS NULL THEN NULL
            WHEN watermark >= DATE '2024-01-19' THEN 'skip' ELSE 'incremental' END AS mode,
       CASE WHEN created AND watermark < DATE '2024-01-19' THEN CAST(watermark + INTERVAL 1 DAY AS DATE) END AS first_day,
       CASE WHEN NOT created OR watermark < DATE '2024-01-19' THEN DATE '2024-01-19' END AS last_day,
       CASE WHEN created AND watermark IS NULL THEN 'bad_state' ELSE 'ok' END AS state
FROM marker_tables WHERE has_flag
