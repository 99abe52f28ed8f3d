SELECT process_execution_log_sk, process_step_id, coalesce(l.record_type, 'JOB') AS record_type,
    if(l.record_type IS NULL, NULL, model_name) AS model_name, NULL::VARCHAR AS parent_step_id,
    execution_status_name, rows_produced, rows_inserted, rows_updated, rows_deleted,
    rows_written_to_result, update_tmstp
FROM execution_log l
