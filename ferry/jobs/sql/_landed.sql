-- Staged lines split at \x01; a record is a line of exactly 11 fields that all parse ('null' is NULL).
landed_fields AS (
    SELECT path, line_no, line, string_split(line, chr(1)) AS f FROM landed_text
),
landed_typed AS (
    SELECT path, line_no, line, f,
        len(f) = 11
        AND (f[1] = 'null' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
        AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
        AND (f[4] = 'null' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
        AND (f[5] = 'null' OR regexp_full_match(f[5], '-?[0-9]{1,16}(\.[0-9]{1,2})?'))
        AND (f[6] = 'null' OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS TINYINT) IS NOT NULL))
        AND (f[9] IN ('null', 'true', 'false'))
        AND (f[10] = 'null' OR (regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') AND TRY_CAST(f[10] AS TIMESTAMP) IS NOT NULL))
        AND (f[11] = 'null' OR (regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') AND TRY_CAST(f[11] AS TIMESTAMP) IS NOT NULL))
        AS ok
    FROM landed_fields
),
landed_records AS (
    SELECT path, line_no,
        CAST(nullif(f[1], 'null') AS BIGINT) AS order_id,
        nullif(f[2], 'null') AS order_no,
        CAST(nullif(f[3], 'null') AS BIGINT) AS member_id,
        CAST(nullif(f[4], 'null') AS INTEGER) AS shop_id,
        CAST(nullif(f[5], 'null') AS DECIMAL(18,2)) AS amount,
        CAST(nullif(f[6], 'null') AS TINYINT) AS pay_status,
        nullif(f[7], 'null') AS order_state,
        nullif(f[8], 'null') AS remark,
        CAST(nullif(f[9], 'null') AS BOOLEAN) AS is_deleted,
        CAST(nullif(f[10], 'null') AS TIMESTAMP) AS ctime,
        CAST(nullif(f[11], 'null') AS TIMESTAMP) AS mtime,
        split_part(path, '/', 2) AS stamp
    FROM landed_typed WHERE ok
),
landed_ids AS (
    SELECT path, line_no, CAST(f[1] AS BIGINT) AS order_id, TRY_CAST(left(f[10], 10) AS DATE) AS day, f[11] AS mtime_text,
           split_part(path, '/', 2) AS stamp
    FROM landed_fields WHERE len(f) = 11 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
