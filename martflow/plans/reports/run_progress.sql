WITH models AS (
    SELECT * FROM execution_log
    WHERE record_type = 'MODEL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
steps AS (
    SELECT *, 'started' AS event_type, execution_start_tmstp AS event_time FROM models
    UNION ALL
    SELECT *, if(execution_status_name = 'SUCCESS', 'completed', 'failed'), execution_end_tmstp
    FROM models
    WHERE execution_end_tmstp IS NOT NULL AND execution_status_name IN ('SUCCESS', 'FAILED')
)
SELECT process_step_id, row_number() OVER so_far AS event_no, model_name, event_type, event_time,
    count(*) FILTER (event_type = 'started') OVER so_far AS total_models,
    count(*) FILTER (event_type = 'completed') OVER so_far AS completed,
    count(*) FILTER (event_type = 'failed') OVER so_far AS failed,
    total_models - completed - failed AS running
FROM steps
WINDOW so_far AS (
    PARTITION BY process_step_id
    ORDER BY event_time, event_type <> 'started', process_execution_log_sk)
