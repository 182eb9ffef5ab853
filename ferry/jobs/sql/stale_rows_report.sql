SELECT order_id, CAST(ctime AS DATE) AS ctime_day, mtime,
       CAST(CAST(mtime AS DATE) - (CAST(ctime AS DATE) + 1) AS INTEGER) AS days_late
FROM t_trade_order
WHERE ctime IS NOT NULL AND mtime IS NOT NULL AND ctime < TIMESTAMP '2024-02-05 00:00:00'
  AND mtime >= CAST(CAST(ctime AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
