WITH nested_models AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT *, if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON
            -> '$.models[*]' AS items
        FROM execution_log WHERE record_type IS NULL
    )
),
attempts AS (
    SELECT model_name, execution_start_tmstp, execution_status_name AS status,
        processing_time_sec AS seconds
    FROM execution_log WHERE record_type = 'MODEL'
    UNION ALL
    SELECT item ->> 'model_name', execution_start_tmstp, item ->> 'status',
        TRY_CAST(item ->> 'duration_seconds' AS BIGINT)
    FROM nested_models
)
SELECT model_name, date_trunc('month', execution_start_tmstp)::DATE AS run_month,
    count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
    failures / count(*) AS failure_rate,
    avg(seconds) FILTER (status = 'SUCCESS') AS mean_seconds,
    max(seconds) FILTER (status = 'SUCCESS') AS max_seconds
FROM attempts
WHERE model_name IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
GROUP BY model_name, run_month
