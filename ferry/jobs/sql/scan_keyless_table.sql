SELECT * FROM t_op_log
