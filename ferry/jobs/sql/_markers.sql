-- State files: <table>.hive and <table>.date, contents trimmed of spaces, tabs, \r and \n.
marker_state AS (
    SELECT regexp_extract(file_name, '^(.*)\.(hive|date)$', 1) AS source_table,
           regexp_extract(file_name, '^(.*)\.(hive|date)$', 2) AS kind,
           trim(content, ' ' || chr(9) || chr(13) || chr(10)) AS text
    FROM marker_files WHERE regexp_matches(file_name, '^.+\.(hive|date)$')
),
marker_tables AS (
    SELECT source_table,
           coalesce(bool_or(kind = 'hive' AND text = '1'), false) AS created,
           max(CASE WHEN kind = 'date' AND regexp_matches(text, '^\d{4}-\d{1,2}-\d{1,2}$')
                    THEN try_strptime(text, '%Y-%m-%d') END)::DATE AS watermark,
           bool_or(kind = 'hive') AS has_flag
    FROM marker_state GROUP BY source_table
)
