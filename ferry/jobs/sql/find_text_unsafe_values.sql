WITH v AS (
    SELECT order_id, 'order_no' AS column_name, order_no AS value FROM t_trade_order
    UNION ALL SELECT order_id, 'order_state', order_state FROM t_trade_order
    UNION ALL SELECT order_id, 'remark', remark FROM t_trade_order
)
SELECT order_id, column_name, 'line_break' AS reason FROM v WHERE contains(value, chr(10)) OR contains(value, chr(13))
UNION ALL SELECT order_id, column_name, 'delimiter' FROM v WHERE contains(value, chr(1))
UNION ALL SELECT order_id, column_name, 'null_marker' FROM v WHERE value = '\N'
