WITH {manifest_lines}
SELECT m.manifest, m.position, m.source_table,
       m.source_table IN (SELECT table_name FROM src_catalog) AS source_exists,
       CASE WHEN starts_with(m.source_table, 't') THEN 'ods' || substr(m.source_table, 2) ELSE m.source_table END AS target_table
FROM manifest_names m
