WITH newest AS (
    SELECT * FROM execution_log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, record_type, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
calls AS (SELECT 'JOB_' || run_id AS process_step_id, * FROM hook_calls),
activity AS (
    SELECT process_step_id,
        unnest([execution_start_tmstp, execution_end_tmstp, insert_tmstp, update_tmstp]) AS moment
    FROM newest
    UNION ALL
    SELECT process_step_id, called_at FROM calls
),
ended AS (
    SELECT process_step_id FROM calls WHERE hook = 'run_end'
    UNION
    SELECT process_step_id FROM newest
    WHERE (record_type = 'JOB' OR record_type IS NULL) AND execution_status_name <> 'RUNNING'
),
abandoned AS (
    SELECT process_step_id, max(moment) AS last_activity
    FROM activity ANTI JOIN ended USING (process_step_id)
    GROUP BY ALL
    HAVING last_activity < TIMESTAMP '2025-08-30'
)
SELECT process_execution_log_sk, process_step_id, record_type, model_name,
    'FAILED' AS execution_status_name, 'Y' AS execution_completed_ind, execution_start_tmstp,
    last_activity AS execution_end_tmstp, TIMESTAMP '2025-08-31' AS update_tmstp,
    date_diff('second', execution_start_tmstp, last_activity) AS processing_time_sec,
    'The run was abandoned: it never ended and was idle for more than 1 day, 0:00:00'
        AS error_message
FROM newest n JOIN abandoned USING (process_step_id)
WHERE execution_status_name = 'RUNNING' AND NOT EXISTS (
    FROM calls c
    WHERE hook = 'model_end' AND n.record_type = 'MODEL'
        AND c.process_step_id = n.process_step_id AND c.model_name = n.model_name)
