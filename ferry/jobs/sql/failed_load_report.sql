SELECT run_id, run_date, source_table, mode, status, first_day, last_day, {failure_message} AS message
FROM load_ledger WHERE status IN ('load_failed', 'create_failed', 'source_error')
QUALIFY row_number() OVER (PARTITION BY run_id, source_table
                           ORDER BY run_date DESC NULLS LAST, status DESC NULLS LAST, mode DESC NULLS LAST,
                                    first_day DESC NULLS LAST, last_day DESC NULLS LAST) = 1
