WITH events AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT *, if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON
            -> '$.execution_timeline[*]' AS items
        FROM execution_log WHERE record_type = 'MODEL'
    )
)
SELECT process_execution_log_sk, process_step_id, model_name, place AS event_no,
    TRY_CAST(item ->> 'step_number' AS BIGINT) AS step_number,
    item ->> 'timestamp' AS event_timestamp, item ->> 'step_type' AS step_type,
    item ->> 'title' AS title, item ->> 'query_id' AS query_id,
    TRY_CAST(item ->> '$.query_result.rows_in_destination' AS BIGINT) AS rows_in_destination,
    item ->> '$.query_result.execution_status' AS execution_status
FROM events
