SELECT 't_trade_order' AS table_name, count(*) AS rows, count(*) FILTER (WHERE ctime IS NULL) AS null_ctime,
       min(ctime) AS min_ctime, max(ctime) AS max_ctime,
       count(*) FILTER (WHERE ctime >= TIMESTAMP '2024-02-05 00:00:00') AS future_rows, count(DISTINCT CAST(ctime AS DATE)) AS days
FROM t_trade_order
UNION ALL
SELECT 't_member', count(*), count(*) FILTER (WHERE ctime IS NULL), min(ctime), max(ctime),
       count(*) FILTER (WHERE ctime >= TIMESTAMP '2024-02-05 00:00:00'), count(DISTINCT CAST(ctime AS DATE))
FROM t_member
UNION ALL
SELECT 't_op_log', count(*), count(*) FILTER (WHERE ctime IS NULL), min(ctime), max(ctime),
       count(*) FILTER (WHERE ctime >= TIMESTAMP '2024-02-05 00:00:00'), count(DISTINCT CAST(ctime AS DATE))
FROM t_op_log
