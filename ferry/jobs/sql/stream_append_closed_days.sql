SELECT *, CAST(ctime AS DATE) AS day FROM t_op_log
WHERE CAST(ctime AS DATE) < (SELECT max(CAST(ctime AS DATE)) FROM t_op_log)
