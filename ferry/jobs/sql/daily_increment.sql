SELECT * FROM t_trade_order
WHERE ctime >= TIMESTAMP '2024-01-16 00:00:00' AND ctime < TIMESTAMP '2024-01-17 00:00:00'
