-- Alert text: "<table>: <status> of <mode> load (<window>)".
format('{}: {} of {} load ({})', source_table, status, coalesce(mode, 'no'),
       coalesce(CASE WHEN mode = 'initial' THEN 'all history through ' || CAST(last_day AS VARCHAR)
            WHEN mode = 'incremental' THEN CAST(first_day AS VARCHAR) || ' to ' || CAST(last_day AS VARCHAR)
            END, 'no window'))
