WITH models AS (
    SELECT *, if(json_valid(destination_obj), destination_obj, NULL)::JSON AS target
    FROM execution_log WHERE record_type = 'MODEL'
)
SELECT process_execution_log_sk, process_step_id, model_name, execution_status_name,
    execution_type_name, execution_start_tmstp, execution_end_tmstp, source_data_cnt AS row_count,
    target ->> 'database' AS database_name, target ->> 'schema' AS schema_name,
    target ->> 'table' AS table_name,
    row_number() OVER (
        PARTITION BY process_step_id ORDER BY execution_start_tmstp, process_execution_log_sk
    ) AS run_position
FROM models
