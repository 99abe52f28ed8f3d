WITH models AS (
    SELECT * FROM execution_log
    WHERE record_type = 'MODEL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
failed AS (
    SELECT process_step_id, model_name, (execution_start_tmstp, process_execution_log_sk) AS place,
        if(json_valid(error_message_obj), error_message_obj, NULL)::JSON ->> 'error_message'
            AS message
    FROM models WHERE execution_status_name = 'FAILED'
)
SELECT process_step_id, count(*) AS error_count,
    first(model_name ORDER BY place) AS first_failed_model,
    string_agg(
        coalesce(model_name, 'unknown') || ': ' || coalesce(message, 'Unknown error'), chr(10)
        ORDER BY place
    ) AS errors
FROM failed
GROUP BY process_step_id
