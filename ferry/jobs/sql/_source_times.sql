-- The time column of every readable source table, one row per source row.
source_times AS (
    SELECT 't_trade_order' AS source_table, ctime FROM t_trade_order
    UNION ALL SELECT 't_member', ctime FROM t_member
    UNION ALL SELECT 't_op_log', ctime FROM t_op_log
)
