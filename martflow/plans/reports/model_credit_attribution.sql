WITH statements AS (
    SELECT * FROM query_history
    QUALIFY 1 = row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC, origin)
),
shares AS (
    SELECT m.warehouse_name, m.start_time,
        (SELECT arg_max(node_id, call_id) FROM hook_calls c
        WHERE c.query_id = s.query_id AND hook = 'model_end' AND node_id IS NOT NULL) AS node_id,
        epoch_us(least(s.end_time, m.end_time)) - epoch_us(greatest(s.start_time, m.start_time))
            AS micros,
        coalesce(credits_used, 0)::DOUBLE * micros
            / sum(micros) OVER (PARTITION BY m.warehouse_name, m.start_time) AS credits
    FROM warehouse_metering m JOIN statements s USING (warehouse_name)
    WHERE s.end_time IS NOT NULL AND micros > 0
)
SELECT 'model' AS cost_kind, node_id, sum(credits) AS credits
FROM shares WHERE node_id IS NOT NULL GROUP BY node_id
UNION ALL
SELECT 'other', NULL, coalesce(sum(credits), 0) FROM shares WHERE node_id IS NULL
UNION ALL
SELECT 'idle', NULL, coalesce(sum(credits_used), 0)::DOUBLE
FROM warehouse_metering ANTI JOIN shares USING (warehouse_name, start_time)
