SELECT order_id,
       coalesce(CAST(order_id AS VARCHAR), '\N') || chr(1) ||
       coalesce(order_no, '\N') || chr(1) ||
       coalesce(CAST(member_id AS VARCHAR), '\N') || chr(1) ||
       coalesce(CAST(shop_id AS VARCHAR), '\N') || chr(1) ||
       coalesce(CAST(amount AS VARCHAR), '\N') || chr(1) ||
       coalesce(CAST(pay_status AS VARCHAR), '\N') || chr(1) ||
       coalesce(order_state, '\N') || chr(1) ||
       coalesce(remark, '\N') || chr(1) ||
       coalesce(CAST(is_deleted AS VARCHAR), '\N') || chr(1) ||
       coalesce(strftime(ctime, '%Y-%m-%d %H:%M:%S.%f'), '\N') || chr(1) ||
       coalesce(strftime(mtime, '%Y-%m-%d %H:%M:%S.%f'), '\N') AS line
FROM t_trade_order
WHERE ctime < TIMESTAMP '2024-01-16 00:00:00'
  AND NOT coalesce(contains(order_no, chr(10)) OR contains(order_no, chr(13)) OR contains(order_no, chr(1)) OR order_no = '\N', false)
  AND NOT coalesce(contains(order_state, chr(10)) OR contains(order_state, chr(13)) OR contains(order_state, chr(1)) OR order_state = '\N', false)
  AND NOT coalesce(contains(remark, chr(10)) OR contains(remark, chr(13)) OR contains(remark, chr(1)) OR remark = '\N', false)
