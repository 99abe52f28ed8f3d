WITH nested_models AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT *, if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON
            -> '$.models[*]' AS items
        FROM execution_log WHERE record_type IS NULL
    )
)
SELECT process_execution_log_sk, process_step_id, place AS model_no,
    item ->> 'model_name' AS model_name, item ->> 'status' AS status,
    TRY_CAST(item ->> 'start_time' AS TIMESTAMP) AS start_time,
    TRY_CAST(item ->> 'end_time' AS TIMESTAMP) AS end_time,
    TRY_CAST(item ->> 'duration_seconds' AS BIGINT) AS duration_seconds
FROM nested_models
