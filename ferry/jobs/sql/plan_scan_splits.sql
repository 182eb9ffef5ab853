SELECT DATE '2024-01-16' AS first_day, DATE '2024-01-16' AS last_day, count(*) AS rows,
       min(order_id) AS lower, max(order_id) AS upper
FROM t_trade_order WHERE ctime >= TIMESTAMP '2024-01-16 00:00:00' AND ctime < TIMESTAMP '2024-01-17 00:00:00'
