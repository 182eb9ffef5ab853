WITH src AS (
    SELECT 't_trade_order' AS source_table, ctime FROM t_trade_order
    UNION ALL SELECT 't_member', ctime FROM t_member
    UNION ALL SELECT 't_op_log', ctime FROM t_op_log
),
loads AS (SELECT DISTINCT run_id, source_table, mode, first_day, last_day, rows_loaded FROM load_ledger
          WHERE status = 'loaded' AND last_day IS NOT NULL AND source_table IN ('t_trade_order', 't_member', 't_op_log')),
counted AS (
    SELECT l.*, (SELECT count(*) FROM src s WHERE s.source_table = l.source_table
                     AND s.ctime < CAST(l.last_day + INTERVAL 1 DAY AS TIMESTAMP)
                     AND (l.mode <> 'incremental' OR s.ctime >= CAST(l.first_day AS TIMESTAMP))) AS source_rows
    FROM loads l
)
SELECT run_id, source_table, mode, first_day, last_day, rows_loaded AS reported, source_rows,
       source_rows - rows_loaded AS difference
FROM counted
