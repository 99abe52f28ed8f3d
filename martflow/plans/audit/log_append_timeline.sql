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
finished AS (
    SELECT *, if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON AS step,
        coalesce(json_extract(step, '$.execution_timeline[*]'), []) AS events,
        greatest(len(events), 1) + 1 AS next_no
    FROM models JOIN model_ends USING (process_step_id, model_name)
)
SELECT process_step_id, model_name, event_no,
    TRY_CAST(event ->> 'step_number' AS BIGINT) AS step_number,
    event ->> 'timestamp' AS event_timestamp, event ->> 'step_type' AS step_type,
    event ->> 'title' AS title, event ->> 'query_id' AS query_id
FROM (SELECT *, unnest(events) AS event, generate_subscripts(events, 1) AS event_no FROM finished)
UNION ALL
SELECT process_step_id, model_name, 1, 1, strftime(execution_start_tmstp, '%Y-%m-%d %H:%M:%S.%g'),
    'MODEL_START', 'Model Started: ' || model_name, step ->> 'query_id_start'
FROM finished WHERE len(events) = 0
UNION ALL
SELECT process_step_id, model_name, next_no, next_no, strftime(called_at, '%Y-%m-%d %H:%M:%S.%g'),
    'MODEL_COMPLETE', 'Model Completed: ' || model_name, query_id
FROM finished
