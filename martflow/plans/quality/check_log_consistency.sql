WITH jobs AS (SELECT * FROM execution_log WHERE record_type = 'JOB'),
models AS (SELECT * FROM execution_log WHERE record_type = 'MODEL'),
findings AS (
    SELECT process_step_id, 'repeated_key' AS rule_name
    FROM (FROM jobs UNION ALL FROM models)
    GROUP BY process_step_id, record_type, model_name
    HAVING count(*) > 1
    UNION ALL
    SELECT process_step_id, 'no_job' FROM models ANTI JOIN jobs USING (process_step_id)
    UNION ALL
    SELECT process_step_id, 'left_running' FROM models
    WHERE execution_status_name = 'RUNNING' AND process_step_id IN (
        SELECT process_step_id FROM jobs WHERE execution_status_name IN ('SUCCESS', 'FAILED'))
)
SELECT process_step_id, rule_name, count(*) AS violations FROM findings GROUP BY ALL
