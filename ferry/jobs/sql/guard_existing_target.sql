SELECT DATE '2024-01-18' AS run_date, table_name AS source_table, 'ods_trade_order' AS target_table, 'initial' AS mode,
       'load_failed' AS status, CAST(NULL AS DATE) AS first_day, DATE '2024-01-17' AS last_day,
       CAST(NULL AS BIGINT) AS rows_loaded,
       'target ods_trade_order already holds loaded batches but the ledger has no load' AS error
FROM src_catalog WHERE table_name = 't_trade_order'
