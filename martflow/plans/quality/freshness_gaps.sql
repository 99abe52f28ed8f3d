WITH loads AS (
    SELECT 'raw_orders' AS source_table, _etl_loaded_at AS gap_start FROM raw_orders
    UNION
    SELECT 'raw_payments', _batched_at FROM raw_payments
),
pairs AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY source_table ORDER BY gap_start) AS gap_end
    FROM loads
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds,
    if(gap_seconds > 43200, 'error', 'warn') AS status
FROM pairs
WHERE gap_seconds > 21600
