WITH {source_times}
SELECT source_table, CAST(ctime AS DATE) AS day, count(*) AS rows FROM source_times
WHERE ctime IS NOT NULL GROUP BY source_table, CAST(ctime AS DATE)
