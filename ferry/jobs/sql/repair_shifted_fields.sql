-- Only order_no and remark can hold the separator: i of the surplus fields belong to order_no, the rest to remark.
WITH shifted AS (
    SELECT path, line_no, string_split(line, chr(1)) AS f FROM landed_text WHERE len(string_split(line, chr(1))) > 11
),
cut AS (
    SELECT path, line_no, f, len(f) - 11 AS e, unnest(range(0, len(f) - 10)) AS i FROM shifted
),
joined AS (
    SELECT path, line_no, [f[1], array_to_string(f[2:2+i], chr(1)), f[3+i], f[4+i], f[5+i], f[6+i], f[7+i],
                           array_to_string(f[8+i:8+e], chr(1)), f[9+e], f[10+e], f[11+e]] AS f
    FROM cut
),
valid AS (
    SELECT *, count(*) OVER (PARTITION BY path, line_no) AS readings FROM joined
    WHERE (f[1] = 'null' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
      AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
      AND (f[4] = 'null' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
      AND (f[5] = 'null' OR regexp_full_match(f[5], '-?[0-9]{1,16}(\.[0-9]{1,2})?'))
      AND (f[6] = 'null' OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS TINYINT) IS NOT NULL))
      AND (f[7] = 'null' OR upper(trim(f[7])) IN ('CREATED', 'PAID', 'SHIPPED', 'DONE', 'CLOSED', 'REFUNDED'))
      AND f[9] IN ('null', 'true', 'false')
      AND (f[10] = 'null' OR (regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') AND TRY_CAST(f[10] AS TIMESTAMP) IS NOT NULL))
      AND (f[11] = 'null' OR (regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') AND TRY_CAST(f[11] AS TIMESTAMP) IS NOT NULL))
)
SELECT path, line_no, CAST(nullif(f[1], 'null') AS BIGINT) AS order_id, nullif(f[2], 'null') AS order_no, CAST(nullif(f[3], 'null') AS BIGINT) AS member_id,
       CAST(nullif(f[4], 'null') AS INTEGER) AS shop_id, CAST(nullif(f[5], 'null') AS DECIMAL(18,2)) AS amount, CAST(nullif(f[6], 'null') AS TINYINT) AS pay_status,
       nullif(f[7], 'null') AS order_state, nullif(f[8], 'null') AS remark, CAST(nullif(f[9], 'null') AS BOOLEAN) AS is_deleted,
       CAST(nullif(f[10], 'null') AS TIMESTAMP) AS ctime, CAST(nullif(f[11], 'null') AS TIMESTAMP) AS mtime
FROM valid WHERE readings = 1
