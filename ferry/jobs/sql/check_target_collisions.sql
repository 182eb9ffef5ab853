WITH {manifest_lines},
named AS (
    SELECT manifest, source_table,
           CASE WHEN starts_with(source_table, 't') THEN 'ods' || substr(source_table, 2) ELSE source_table END AS target_table
    FROM manifest_names
)
SELECT manifest, source_table, target_table FROM named
QUALIFY count(*) OVER (PARTITION BY manifest, target_table) > 1
