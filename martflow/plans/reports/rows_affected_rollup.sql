WITH models AS (
    SELECT * FROM execution_log
    WHERE record_type = 'MODEL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
)
SELECT process_step_id, model_name, coalesce(m.rows_inserted, 0) AS rows_inserted,
    coalesce(m.rows_updated, 0) AS rows_updated, coalesce(m.rows_deleted, 0) AS rows_deleted,
    coalesce(sum(m.rows_inserted) OVER run, 0)::BIGINT AS run_inserted,
    coalesce(sum(m.rows_updated) OVER run, 0)::BIGINT AS run_updated,
    coalesce(sum(m.rows_deleted) OVER run, 0)::BIGINT AS run_deleted
FROM models m
WINDOW run AS (PARTITION BY process_step_id)
