-- Every manifest line: split at \n (no line after a final \n), one trailing \r dropped, spaces and tabs trimmed.
manifest_pieces AS (
    SELECT manifest, content, unnest(string_split(content, chr(10))) AS raw,
           generate_subscripts(string_split(content, chr(10)), 1) AS pos,
           len(string_split(content, chr(10))) AS n
    FROM manifest_files
),
manifest_lines AS (
    SELECT manifest, CAST(pos AS INTEGER) AS line_no,
           trim(CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END, ' ' || chr(9)) AS name
    FROM manifest_pieces
    WHERE NOT (suffix(content, chr(10)) AND pos = n)
),
manifest_report AS (
    SELECT manifest, line_no, name,
           CASE WHEN name = '' THEN 'blank'
                WHEN line_no > min(line_no) OVER (PARTITION BY manifest, name) THEN 'repeat' END AS reason
    FROM manifest_lines
),
manifest_names AS (
    SELECT manifest, CAST(row_number() OVER (PARTITION BY manifest ORDER BY line_no) AS INTEGER) AS position,
           name AS source_table
    FROM manifest_report WHERE reason IS NULL
)
