WITH models AS (
    SELECT * FROM execution_log
    WHERE record_type = 'MODEL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
model_ends AS (
    SELECT *, 'JOB_' || run_id AS process_step_id FROM hook_calls
    WHERE hook = 'model_end' AND model_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY called_at DESC, call_id DESC)
),
metrics AS (
    SELECT query_id, origin, start_time,
        coalesce(rows_produced, 0) AS rows_produced,
        coalesce(rows_inserted, 0) AS rows_inserted,
        coalesce(if(origin = 'account', rows_updated, 0), 0) AS rows_updated,
        coalesce(if(origin = 'account', rows_deleted, 0), 0) AS rows_deleted,
        coalesce(if(origin = 'account', rows_written_to_result, 0), 0) AS rows_written_to_result
    FROM query_history
    WHERE origin IN ('session', 'account')
    QUALIFY 1 = row_number() OVER (PARTITION BY query_id ORDER BY origin DESC, start_time DESC)
)
SELECT process_step_id, model_name, process_execution_log_sk,
    if(call_id IS NULL, execution_status_name, 'SUCCESS') AS execution_status_name,
    if(call_id IS NULL, execution_completed_ind, 'Y') AS execution_completed_ind,
    coalesce(called_at, execution_end_tmstp) AS execution_end_tmstp,
    coalesce(called_at, update_tmstp) AS update_tmstp,
    coalesce(date_diff('second', execution_start_tmstp, called_at), processing_time_sec)
        AS processing_time_sec,
    if(call_id IS NULL, source_data_cnt, model_rows) AS source_data_cnt,
    if(call_id IS NULL, l.rows_produced, coalesce(m.rows_produced, 0)) AS rows_produced,
    if(call_id IS NULL, l.rows_inserted, coalesce(m.rows_inserted, 0)) AS rows_inserted,
    if(call_id IS NULL, l.rows_updated, coalesce(m.rows_updated, 0)) AS rows_updated,
    if(call_id IS NULL, l.rows_deleted, coalesce(m.rows_deleted, 0)) AS rows_deleted,
    if(call_id IS NULL, l.rows_written_to_result, coalesce(m.rows_written_to_result, 0))
        AS rows_written_to_result
FROM models l
LEFT JOIN model_ends USING (process_step_id, model_name)
LEFT JOIN metrics m USING (query_id)
