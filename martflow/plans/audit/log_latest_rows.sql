SELECT process_step_id, record_type, model_name, process_execution_log_sk, execution_status_name,
    insert_tmstp, update_tmstp, count(*) OVER same_key AS key_rows
FROM execution_log
WINDOW same_key AS (PARTITION BY process_step_id, record_type, model_name)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
        process_execution_log_sk DESC)
