WITH changes AS (
    SELECT *,
        1 + (_etl_loaded_at >= '2025-04-01')::BIGINT + (_etl_loaded_at >= '2025-07-01')::BIGINT
        + (_etl_loaded_at >= '2025-10-01')::BIGINT AS loaded_in
    FROM raw_orders
),
states AS (
    SELECT state_no, id, (user_id, order_date, status) AS content
    FROM range(1, 5) t(state_no) JOIN changes ON loaded_in <= state_no
    WHERE id IS NOT NULL
    QUALIFY status IS DISTINCT FROM 'cancelled' AND 1 = row_number() OVER (
        PARTITION BY state_no, id
        ORDER BY _etl_loaded_at DESC, status DESC NULLS LAST, user_id DESC NULLS LAST,
            order_date DESC NULLS LAST)
),
pairs AS (
    SELECT coalesce(a.state_no, b.state_no + 1) AS batch_no, b.id AS id_before, a.id AS id_after,
        a.content IS DISTINCT FROM b.content AS differs
    FROM states b FULL JOIN states a ON a.id = b.id AND a.state_no = b.state_no + 1
)
SELECT 'JOB_backfill_' || batch_no AS process_step_id, 'SUCCESS' AS execution_status_name,
    count(id_after) FILTER (id_before IS NULL) AS rows_inserted,
    count(*) FILTER (id_before = id_after AND differs) AS rows_updated,
    count(id_before) FILTER (id_after IS NULL) AS rows_deleted,
    count(id_after) AS source_data_cnt
FROM range(1, 5) t(batch_no) LEFT JOIN pairs USING (batch_no)
GROUP BY batch_no
