SELECT * FROM t_trade_order
