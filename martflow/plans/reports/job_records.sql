SELECT process_execution_log_sk, process_step_id, record_type, model_name, execution_status_name,
    execution_type_name, execution_start_tmstp, execution_end_tmstp, source_data_cnt AS row_count,
    row_number() OVER (run ORDER BY record_type, execution_start_tmstp, process_execution_log_sk)
        AS job_first_position,
    row_number() OVER (
        run ORDER BY record_type DESC, execution_start_tmstp, process_execution_log_sk
    ) AS models_first_position
FROM execution_log
WHERE record_type IN ('JOB', 'MODEL')
WINDOW run AS (PARTITION BY process_step_id)
