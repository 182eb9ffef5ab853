WITH c AS (
    SELECT table_name, ordinal, column_name, is_nullable, lower(trim(column_type)) AS t,
           regexp_extract(lower(trim(column_type)), '^([a-z]+)', 1) AS base,
           regexp_extract(lower(trim(column_type)), '^[a-z]+\s*\(\s*(\d+)\s*\)', 1) AS width
    FROM src_columns WHERE snapshot_date = DATE '2024-01-20'
)
SELECT table_name, ordinal, column_name,
       CASE
           WHEN base = 'tinyint' AND width = '1' THEN 'BOOLEAN'
           WHEN base = 'bit' AND width IN ('1', '') THEN 'BOOLEAN'
           WHEN base = 'bit' THEN 'BINARY'
           WHEN base = 'tinyint' AND contains(t, 'unsigned') THEN 'SMALLINT'
           WHEN base = 'tinyint' THEN 'TINYINT'
           WHEN base = 'smallint' AND contains(t, 'unsigned') THEN 'INT'
           WHEN base = 'smallint' THEN 'SMALLINT'
           WHEN base IN ('mediumint', 'int', 'integer') AND contains(t, 'unsigned') THEN 'BIGINT'
           WHEN base IN ('mediumint', 'int', 'integer') THEN 'INT'
           WHEN base = 'bigint' AND contains(t, 'unsigned') THEN 'DECIMAL(20,0)'
           WHEN base = 'bigint' THEN 'BIGINT'
           WHEN base = 'float' THEN 'FLOAT'
           WHEN base IN ('double', 'real') THEN 'DOUBLE'
           WHEN base IN ('decimal', 'numeric') THEN
               'DECIMAL(' || coalesce(nullif(regexp_extract(t, '^(?:decimal|numeric)\s*\(\s*(\d+)', 1), ''), '10') || ',' ||
               coalesce(nullif(regexp_extract(t, '^(?:decimal|numeric)\s*\(\s*\d+\s*,\s*(\d+)\s*\)', 1), ''), '0') || ')'
           WHEN base IN ('char', 'varchar', 'text', 'tinytext', 'mediumtext', 'longtext', 'json', 'enum', 'set') THEN 'STRING'
           WHEN base IN ('blob', 'tinyblob', 'mediumblob', 'longblob', 'binary', 'varbinary') THEN 'BINARY'
           WHEN base = 'date' THEN 'DATE'
           WHEN base = 'datetime' THEN 'TIMESTAMP_NTZ'
           WHEN base = 'timestamp' THEN 'TIMESTAMP'
           WHEN base = 'year' THEN 'DATE'
           WHEN base = 'time' THEN 'TIMESTAMP'
       END AS spark_type,
       is_nullable = 'YES' AS nullable
FROM c
