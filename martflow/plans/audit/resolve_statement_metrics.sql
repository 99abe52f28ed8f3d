SELECT query_id, origin, start_time,
    coalesce(rows_produced, 0) AS rows_produced,
    coalesce(rows_inserted, 0) AS rows_inserted,
    coalesce(if(origin = 'account', rows_updated, 0), 0) AS rows_updated,
    coalesce(if(origin = 'account', rows_deleted, 0), 0) AS rows_deleted,
    coalesce(if(origin = 'account', rows_written_to_result, 0), 0) AS rows_written_to_result
FROM query_history
WHERE origin IN ('session', 'account')
QUALIFY 1 = row_number() OVER (PARTITION BY query_id ORDER BY origin DESC, start_time DESC)
