WITH model_starts AS (
    SELECT *, 'JOB_' || run_id AS process_step_id FROM hook_calls
    WHERE hook = 'model_start' AND model_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY called_at DESC, call_id DESC)
),
model_ends AS (
    SELECT *, 'JOB_' || run_id AS process_step_id FROM hook_calls
    WHERE hook = 'model_end' AND model_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY called_at DESC, call_id DESC)
),
run_ends AS (
    SELECT run_id, 'JOB_' || run_id AS process_step_id, max(called_at) AS ended_at
    FROM hook_calls
    WHERE hook = 'run_end'
    GROUP BY run_id
),
metrics AS (
    SELECT query_id, origin, start_time,
        coalesce(rows_produced, 0) AS rows_produced,
        coalesce(rows_inserted, 0) AS rows_inserted,
        coalesce(if(origin = 'account', rows_updated, 0), 0) AS rows_updated,
        coalesce(if(origin = 'account', rows_deleted, 0), 0) AS rows_deleted,
        coalesce(if(origin = 'account', rows_written_to_result, 0), 0) AS rows_written_to_result
    FROM query_history
    WHERE origin IN ('session', 'account')
    QUALIFY 1 = row_number() OVER (PARTITION BY query_id ORDER BY origin DESC, start_time DESC)
),
errors AS (SELECT DISTINCT run_id, model_name FROM run_results WHERE status = 'error'),
models AS (
    SELECT run_id, 'MODEL' AS record_type, model_name,
        CASE WHEN f.ended_at IS NOT NULL THEN 'FAILED'
            WHEN e.called_at IS NOT NULL THEN 'SUCCESS' ELSE 'RUNNING' END AS status,
        s.called_at AS started, coalesce(f.ended_at, e.called_at) AS ended,
        e.model_rows, coalesce(rows_inserted, 0) AS rows_inserted
    FROM model_starts s
    LEFT JOIN model_ends e USING (run_id, model_name)
    LEFT JOIN (FROM errors JOIN run_ends USING (run_id)) f USING (run_id, model_name)
    LEFT JOIN metrics m ON m.query_id = e.query_id
),
jobs AS (
    SELECT run_id, 'JOB' AS record_type,
        CASE WHEN ended_at IS NULL THEN 'RUNNING'
            WHEN run_id IN (SELECT run_id FROM errors) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
        started, ended_at AS ended,
        (SELECT sum(model_rows) FROM models m WHERE m.run_id = s.run_id)::BIGINT AS model_rows
    FROM (SELECT run_id, max(called_at) AS started FROM hook_calls WHERE hook = 'run_start'
        GROUP BY run_id) s
    LEFT JOIN run_ends USING (run_id)
)
SELECT 'JOB_' || run_id AS process_step_id, record_type, model_name,
    status AS execution_status_name, if(ended IS NULL, 'N', 'Y') AS execution_completed_ind,
    started AS execution_start_tmstp, ended AS execution_end_tmstp,
    date_diff('second', started, ended) AS processing_time_sec,
    model_rows AS source_data_cnt, rows_inserted
FROM (FROM models UNION ALL BY NAME FROM jobs)
