WITH jobs AS (
    SELECT * FROM execution_log
    WHERE record_type = 'JOB'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
run_ends AS (
    SELECT run_id, 'JOB_' || run_id AS process_step_id, max(called_at) AS ended_at
    FROM hook_calls
    WHERE hook = 'run_end'
    GROUP BY run_id
),
counts AS (
    SELECT process_step_id, ended_at, count(DISTINCT result_no) AS total_models,
        count(DISTINCT result_no) FILTER (status = 'success') AS successful_models,
        count(DISTINCT result_no) FILTER (status = 'error') AS failed_models,
        count(DISTINCT result_no) FILTER (status = 'skipped') AS skipped_models
    FROM run_ends LEFT JOIN run_results USING (run_id)
    GROUP BY ALL
)
SELECT process_step_id, process_execution_log_sk,
    if(failed_models > 0, 'FAILED', 'SUCCESS') AS execution_status_name,
    'Y' AS execution_completed_ind, ended_at AS execution_end_tmstp,
    date_diff('second', execution_start_tmstp, ended_at) AS processing_time_sec,
    total_models, successful_models, failed_models, skipped_models,
    nullif(failed_models, 0) AS error_count
FROM jobs JOIN counts USING (process_step_id)
