WITH {landed},
staged AS (SELECT order_id, arg_max(mtime_text, stamp) AS mtime_text FROM landed_ids GROUP BY order_id)
SELECT s.order_id,
       CASE WHEN st.order_id IS NULL THEN 'insert'
            WHEN s.mtime IS DISTINCT FROM (CASE WHEN st.mtime_text <> 'null' THEN TRY_CAST(st.mtime_text AS TIMESTAMP) END) THEN 'update'
            ELSE 'same' END AS action
FROM t_trade_order s LEFT JOIN staged st USING (order_id)
WHERE s.ctime IS NOT NULL AND CAST(s.ctime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-14'
