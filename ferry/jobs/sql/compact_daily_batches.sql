SELECT * FROM t_op_log WHERE ctime < TIMESTAMP '2024-02-05 00:00:00'
