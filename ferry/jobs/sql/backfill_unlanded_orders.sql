WITH {landed}
SELECT * FROM t_trade_order
WHERE ctime IS NOT NULL AND CAST(ctime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-14'
  AND order_id NOT IN (SELECT order_id FROM landed_ids)
