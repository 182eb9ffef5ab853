WITH {landed},
extracts AS (
    SELECT stamp, order_id, order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime FROM landed_records
    WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY stamp, order_id ORDER BY path DESC, line_no DESC) = 1
    UNION ALL
    SELECT '240205060000', order_id, nullif(order_no, 'null'), member_id, shop_id, amount, pay_status, nullif(order_state, 'null'), nullif(remark, 'null'), is_deleted, ctime, mtime
    FROM t_trade_order
),
starts AS (
    SELECT *, row_number() OVER o = 1 OR lag(row(order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime)) OVER o
              IS DISTINCT FROM row(order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime) AS changed
    FROM extracts WINDOW o AS (PARTITION BY order_id ORDER BY stamp)
)
SELECT order_id, stamp AS valid_from, lead(stamp) OVER (PARTITION BY order_id ORDER BY stamp) AS valid_to,
       order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime
FROM starts WHERE changed
