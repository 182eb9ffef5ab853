WITH {landed},
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-14', INTERVAL 1 DAY)) AS DATE) AS day),
src AS (SELECT order_id, CAST(ctime AS DATE) AS day FROM t_trade_order
        WHERE ctime IS NOT NULL AND CAST(ctime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-14')
SELECT d.day,
       (SELECT count(*) FROM src WHERE src.day = d.day) AS source_rows,
       (SELECT count(*) FROM landed_ids l WHERE l.day = d.day) AS landed_rows,
       (SELECT count(DISTINCT order_id) FROM landed_ids l WHERE l.day = d.day) AS landed_ids,
       (SELECT count(*) FROM src WHERE src.day = d.day AND src.order_id NOT IN (SELECT order_id FROM landed_ids)) AS missing_ids
FROM days d
