-- The target name rule: a leading lower-case 't' becomes 'ods'.
CASE WHEN starts_with(source_table, 't') THEN 'ods' || substr(source_table, 2) ELSE source_table END
