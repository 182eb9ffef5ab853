WITH {markers}
SELECT source_table, created, watermark FROM marker_tables
