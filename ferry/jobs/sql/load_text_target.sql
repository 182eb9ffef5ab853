SELECT * FROM t_trade_order
WHERE ctime < TIMESTAMP '2024-01-16 00:00:00'
  AND NOT coalesce(contains(order_no, chr(10)) OR contains(order_no, chr(13)) OR contains(order_no, chr(1)) OR order_no = '\N', false)
  AND NOT coalesce(contains(order_state, chr(10)) OR contains(order_state, chr(13)) OR contains(order_state, chr(1)) OR order_state = '\N', false)
  AND NOT coalesce(contains(remark, chr(10)) OR contains(remark, chr(13)) OR contains(remark, chr(1)) OR remark = '\N', false)
