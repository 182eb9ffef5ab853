SELECT CAST(member_id AS VARCHAR) || chr(1) || coalesce(CAST(order_id AS VARCHAR), '\N') || chr(1) || action || chr(1) ||
       coalesce(detail, '\N') || chr(1) || coalesce(client_ip, '\N') || chr(1) || strftime(ctime, '%Y-%m-%d %H:%M:%S.%f') AS line
FROM t_op_log
WHERE ctime < TIMESTAMP '2024-01-20 00:00:00'
  AND NOT regexp_matches(action || coalesce(detail, '') || coalesce(client_ip, ''), '[\n\r\x01]')
  AND action <> '\N' AND coalesce(detail, '') <> '\N' AND coalesce(client_ip, '') <> '\N'
