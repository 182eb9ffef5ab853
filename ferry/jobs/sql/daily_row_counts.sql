SELECT CAST(ctime AS DATE) AS day, count(*) AS rows FROM t_op_log
WHERE ctime < TIMESTAMP '2024-01-17 00:00:00' GROUP BY 1
