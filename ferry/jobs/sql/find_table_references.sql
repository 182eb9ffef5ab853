WITH vals AS (
    SELECT 't_trade_order' AS table_name, unnest(['order_id', 'member_id', 'shop_id', 'pay_status']) AS column_name, unnest([order_id, member_id, shop_id, pay_status]) AS value FROM t_trade_order
    UNION ALL SELECT 't_member', unnest(['member_id', 'level']), unnest([member_id, level]) FROM t_member
    UNION ALL SELECT 't_op_log', unnest(['member_id', 'order_id']), unnest([member_id, order_id]) FROM t_op_log
    UNION ALL SELECT 't_coupon', 'coupon_id', coupon_id FROM t_coupon
    UNION ALL SELECT 't_coupon_use', unnest(['use_id', 'coupon_id', 'member_id', 'order_id']), unnest([use_id, coupon_id, member_id, order_id]) FROM t_coupon_use
    UNION ALL SELECT 't_pay_flow', unnest(['flow_id', 'order_id', 'member_id']), unnest([flow_id, order_id, member_id]) FROM t_pay_flow
    UNION ALL SELECT 't_refund_apply', unnest(['apply_id', 'order_id', 'member_id']), unnest([apply_id, order_id, member_id]) FROM t_refund_apply
    UNION ALL SELECT 't_review', unnest(['review_id', 'order_id', 'member_id', 'stars']), unnest([review_id, order_id, member_id, stars]) FROM t_review
),
totals AS (
    SELECT table_name, column_name, count(DISTINCT value) AS distinct_values, count(value) AS filled_rows, count(*) AS all_rows
    FROM vals GROUP BY ALL
),
keys AS (SELECT table_name AS key_table, column_name AS key_column FROM totals WHERE distinct_values = all_rows),
pairs AS (
    SELECT t.*, k.*, (SELECT count(DISTINCT v.value) FROM vals v WHERE v.table_name = t.table_name AND v.column_name = t.column_name
        AND v.value IN (SELECT h.value FROM vals h WHERE h.table_name = k.key_table AND h.column_name = k.key_column)) AS found_values,
        (SELECT count(v.value) FROM vals v WHERE v.table_name = t.table_name AND v.column_name = t.column_name
        AND v.value IN (SELECT h.value FROM vals h WHERE h.table_name = k.key_table AND h.column_name = k.key_column)) AS found_rows
    FROM totals t, keys k WHERE t.table_name <> k.key_table
)
SELECT table_name, column_name, key_table, key_column, distinct_values, filled_rows, filled_rows - found_rows AS orphan_rows
FROM pairs WHERE distinct_values > 0 AND found_values * 10 >= distinct_values * 9
