WITH jobs AS (
    SELECT *,
        if(json_valid(destination_data_cnt_obj), destination_data_cnt_obj, NULL)::JSON AS counts
    FROM execution_log WHERE record_type IS NULL AND execution_type_name = 'DBT_JOB_RUN'
)
SELECT process_execution_log_sk, process_step_id, execution_status_name, execution_start_tmstp,
    execution_end_tmstp,
    date_diff('second', execution_start_tmstp, execution_end_tmstp) AS total_duration_seconds,
    TRY_CAST(counts ->> 'total_models' AS BIGINT) AS total_models,
    TRY_CAST(counts ->> 'success' AS BIGINT) AS success_models,
    TRY_CAST(counts ->> 'failed' AS BIGINT) AS failed_models,
    TRY_CAST(counts ->> 'skipped' AS BIGINT) AS skipped_models,
    row_number() OVER (ORDER BY insert_tmstp DESC, process_execution_log_sk) AS list_position
FROM jobs
