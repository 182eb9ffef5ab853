SELECT * FROM t_op_log
WHERE ctime <= TIMESTAMP '2024-01-15 23:59:59'
   OR (ctime >= TIMESTAMP '2024-01-19 00:00:00' AND ctime <= TIMESTAMP '2024-01-19 23:59:59')
