SELECT table_name AS source_table,
       CASE WHEN starts_with(table_name, 't') THEN 'ods' || substr(table_name, 2) ELSE table_name END AS target_table
FROM src_catalog
