SELECT table_name AS source_table, table_type FROM src_catalog
