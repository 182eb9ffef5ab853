SELECT * FROM t_op_log WHERE ctime < TIMESTAMP '2024-01-20 00:00:00'
