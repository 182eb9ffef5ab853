WITH {manifest_lines},
times AS (
    SELECT 't_trade_order' AS source_table, ctime FROM t_trade_order UNION ALL SELECT 't_member', ctime FROM t_member
    UNION ALL SELECT 't_op_log', ctime FROM t_op_log UNION ALL SELECT 't_coupon', ctime FROM t_coupon
    UNION ALL SELECT 't_coupon_use', ctime FROM t_coupon_use UNION ALL SELECT 't_pay_flow', ctime FROM t_pay_flow
    UNION ALL SELECT 't_refund_apply', ctime FROM t_refund_apply UNION ALL SELECT 't_review', ctime FROM t_review
),
names AS (
    SELECT source_table FROM manifest_names WHERE manifest = 'full' AND source_table IN (SELECT table_name FROM src_catalog)
    AND source_table IN ('t_trade_order', 't_member', 't_op_log', 't_coupon', 't_coupon_use', 't_pay_flow', 't_refund_apply', 't_review')
),
runs AS (SELECT CAST(unnest(generate_series(DATE '2024-01-16', DATE '2024-02-05', INTERVAL 1 DAY)) AS DATE) AS run_date),
plan AS (
    SELECT run_date, source_table, run_date = DATE '2024-01-16' AS first, CAST(run_date - INTERVAL 1 DAY AS DATE) AS last_day FROM runs, names
)
SELECT p.run_date, p.source_table, {target} AS target_table, CASE WHEN first THEN 'initial' ELSE 'incremental' END AS mode, 'loaded' AS status,
       CASE WHEN NOT first THEN last_day END AS first_day, last_day,
       (SELECT count(*) FROM times t WHERE t.source_table = p.source_table AND t.ctime < CAST(p.run_date AS TIMESTAMP)
           AND (first OR t.ctime >= CAST(last_day AS TIMESTAMP))) AS rows_loaded,
       CAST(row_number() OVER (PARTITION BY p.source_table ORDER BY p.run_date) AS INTEGER) AS table_seq
FROM plan p
