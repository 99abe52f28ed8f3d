WITH events AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT *, if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON
            -> '$.execution_timeline[*]' AS items
        FROM execution_log WHERE record_type IN ('JOB', 'MODEL')
    )
)
SELECT process_step_id,
    row_number() OVER (
        PARTITION BY process_step_id
        ORDER BY item ->> 'timestamp' NULLS LAST,
            (item ->> 'step_type') IS DISTINCT FROM 'JOB_START',
            (item ->> 'step_type') IS NOT DISTINCT FROM 'JOB_COMPLETE',
            process_execution_log_sk, place
    ) AS event_no,
    process_execution_log_sk, model_name, item ->> 'timestamp' AS event_timestamp,
    item ->> 'level' AS event_level, item ->> 'step_type' AS step_type, item ->> 'title' AS title
FROM events
