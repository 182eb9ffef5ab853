SELECT * FROM t_member WHERE ctime < TIMESTAMP '2024-01-17 00:00:00'
