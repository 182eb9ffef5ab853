WITH {landed}
SELECT path, line_no, order_id, order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime
FROM landed_records
