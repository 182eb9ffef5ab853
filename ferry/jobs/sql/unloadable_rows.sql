SELECT order_id, ctime, CASE WHEN ctime IS NULL THEN 'no_time' ELSE 'not_due' END AS reason
FROM t_trade_order WHERE ctime IS NULL OR ctime >= TIMESTAMP '2024-02-05 00:00:00'
