SELECT DISTINCT call_id, run_id, model_name, called_at AS started_at,
    called_at + INTERVAL 15 MINUTE AS deadline
FROM hook_calls s
WHERE hook = 'model_start' AND model_name IS NOT NULL
    AND deadline < (SELECT max(called_at) FROM hook_calls)
    AND NOT EXISTS (
        SELECT 1 FROM hook_calls e
        WHERE e.run_id = s.run_id AND e.called_at <= s.called_at + INTERVAL 15 MINUTE
            AND (e.hook = 'run_end' OR (e.hook = 'model_end' AND e.model_name = s.model_name)))
