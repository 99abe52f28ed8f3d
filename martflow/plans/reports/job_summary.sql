WITH jobs AS (
    SELECT *, if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON AS step
    FROM execution_log WHERE record_type = 'JOB'
)
SELECT process_execution_log_sk, process_step_id, execution_status_name, execution_start_tmstp,
    execution_end_tmstp, source_data_cnt AS total_rows, step ->> 'job_status' AS job_status,
    TRY_CAST(step ->> 'total_models' AS BIGINT) AS total_models,
    TRY_CAST(step ->> 'successful_models' AS BIGINT) AS successful,
    TRY_CAST(step ->> 'failed_models' AS BIGINT) AS failed
FROM jobs
