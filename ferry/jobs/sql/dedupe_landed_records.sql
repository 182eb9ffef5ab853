WITH {landed}
SELECT order_id, order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime, stamp
FROM landed_records WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stamp DESC) = 1
