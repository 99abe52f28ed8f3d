WITH models AS (
    SELECT * FROM execution_log
    WHERE record_type = 'MODEL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
run_ends AS (
    SELECT run_id, 'JOB_' || run_id AS process_step_id, max(called_at) AS ended_at
    FROM hook_calls
    WHERE hook = 'run_end'
    GROUP BY run_id
)
SELECT process_step_id, model_name, process_execution_log_sk, 'FAILED' AS execution_status_name,
    'Y' AS execution_completed_ind, ended_at AS execution_end_tmstp,
    date_diff('second', execution_start_tmstp, ended_at) AS processing_time_sec,
    'MODEL_EXECUTION_FAILED' AS error_type,
    left(replace(replace(coalesce(message, 'Unknown error'), chr(10), ' '), chr(13), ''), 500)
        AS error_message
FROM models JOIN run_ends USING (process_step_id) JOIN run_results USING (run_id, model_name)
WHERE status = 'error'
QUALIFY 1 = row_number() OVER (PARTITION BY process_step_id, model_name ORDER BY result_no)
