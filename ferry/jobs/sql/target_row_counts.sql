SELECT 'ods_trade_order' AS target_table, count(*) AS row_count, CAST(sum(order_id) AS DECIMAL(38,0)) AS key_sum
FROM t_trade_order WHERE ctime < TIMESTAMP '2024-01-16 00:00:00'
UNION ALL
SELECT 'ods_member', count(*), CAST(sum(member_id) AS DECIMAL(38,0)) FROM t_member WHERE ctime < TIMESTAMP '2024-01-16 00:00:00'
UNION ALL
SELECT 'ods_op_log', count(*), CAST(sum(member_id) AS DECIMAL(38,0)) FROM t_op_log WHERE ctime < TIMESTAMP '2024-01-16 00:00:00'
