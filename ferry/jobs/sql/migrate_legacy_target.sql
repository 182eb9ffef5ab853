WITH {landed},
seeded AS (
    SELECT order_id, order_no, member_id, shop_id, amount, pay_status, order_state, remark, is_deleted, ctime, mtime
    FROM landed_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stamp DESC) = 1
)
SELECT * FROM seeded
UNION ALL
SELECT * FROM t_trade_order WHERE ctime >= TIMESTAMP '2024-01-15 00:00:00' AND ctime < TIMESTAMP '2024-01-16 00:00:00'
