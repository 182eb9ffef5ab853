WITH {landed}
SELECT CAST(ctime AS DATE) AS day, count(DISTINCT stamp) AS stamps, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
       count(*) AS records
FROM landed_records WHERE ctime IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT stamp) >= 2
