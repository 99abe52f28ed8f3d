WITH model_ends AS (
    SELECT *, 'JOB_' || run_id AS process_step_id FROM hook_calls
    WHERE hook = 'model_end' AND model_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY called_at DESC, call_id DESC)
),
run_ends AS (
    SELECT run_id, 'JOB_' || run_id AS process_step_id, max(called_at) AS ended_at
    FROM hook_calls
    WHERE hook = 'run_end'
    GROUP BY run_id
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
),
errors AS (
    SELECT run_id, list(model_name) AS names FROM run_results WHERE status = 'error' GROUP BY run_id
),
opened AS (
    SELECT 'JOB_' || run_id AS process_step_id,
        if(hook = 'run_start', 'JOB', 'MODEL') AS record_type,
        if(hook = 'run_start', NULL, model_name) AS model_name,
        if(hook = 'run_start', NULL, 0) AS rows_inserted, 'RUNNING' AS execution_status_name,
        'N' AS execution_completed_ind, called_at AS execution_start_tmstp,
        called_at AS insert_tmstp, call_id
    FROM hook_calls c
    WHERE hook = 'run_start' OR (hook = 'model_start' AND c.model_name IS NOT NULL)
),
newest AS (
    SELECT * FROM (FROM execution_log UNION ALL BY NAME FROM opened)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, record_type, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            call_id DESC NULLS LAST, process_execution_log_sk DESC)
),
ended AS (
    SELECT l.*,
        r.ended_at IS NOT NULL AND record_type = 'JOB' AS closes,
        ((closes AND names IS NOT NULL)
            OR (record_type = 'MODEL' AND list_contains(names, l.model_name))) IS TRUE AS fails,
        if(closes OR fails, r.ended_at, e.called_at) AS new_end,
        if(e.call_id IS NULL, l.source_data_cnt, e.model_rows) AS new_count,
        if(e.call_id IS NULL, l.rows_inserted, coalesce(m.rows_inserted, 0)) AS new_inserted
    FROM newest l
    LEFT JOIN run_ends r ON r.process_step_id = l.process_step_id
    LEFT JOIN errors x ON x.run_id = r.run_id
    LEFT JOIN model_ends e ON e.process_step_id = l.process_step_id
        AND e.model_name = l.model_name AND record_type = 'MODEL'
    LEFT JOIN metrics m ON m.query_id = e.query_id
)
SELECT process_step_id, record_type, model_name,
    if(new_end IS NULL, execution_status_name, if(fails, 'FAILED', 'SUCCESS'))
        AS execution_status_name,
    if(new_end IS NULL, execution_completed_ind, 'Y') AS execution_completed_ind,
    execution_start_tmstp, coalesce(new_end, execution_end_tmstp) AS execution_end_tmstp,
    coalesce(date_diff('second', execution_start_tmstp, new_end), processing_time_sec)
        AS processing_time_sec,
    if(closes, sum(new_count) FILTER (record_type = 'MODEL') OVER (PARTITION BY process_step_id),
        new_count)::BIGINT AS source_data_cnt,
    new_inserted AS rows_inserted
FROM ended
