WITH failed AS (
    SELECT *, if(json_valid(destination_obj), destination_obj, NULL)::JSON AS target,
        if(json_valid(error_message_obj), error_message_obj, NULL)::JSON AS error
    FROM execution_log WHERE record_type = 'MODEL' AND execution_status_name = 'FAILED'
)
SELECT process_execution_log_sk, process_step_id AS job_id, model_name, execution_start_tmstp,
    execution_end_tmstp, target ->> 'full_name' AS table_name, error ->> 'error_type' AS error_type,
    error ->> 'error_message' AS error_message,
    row_number() OVER (ORDER BY execution_start_tmstp DESC, process_execution_log_sk)
        AS list_position
FROM failed
