WITH o AS (SELECT DISTINCT table_name, column_name, column_type AS old_type FROM src_columns WHERE snapshot_date = DATE '2023-12-01'),
n AS (SELECT DISTINCT table_name, column_name, column_type AS new_type FROM src_columns WHERE snapshot_date = DATE '2024-01-20'),
both_t AS (SELECT table_name FROM o INTERSECT SELECT table_name FROM n),
p AS (SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.column_name, n.column_name) AS column_name, old_type, new_type
      FROM o FULL OUTER JOIN n ON o.table_name = n.table_name AND o.column_name = n.column_name)
SELECT table_name, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type
FROM p WHERE table_name IN (SELECT table_name FROM both_t) AND (old_type IS NULL OR new_type IS NULL OR old_type <> new_type)
