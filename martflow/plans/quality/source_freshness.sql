SELECT *, date_diff('second', max_loaded_at, TIMESTAMP '2026-01-01 04:00:00') AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 43200 THEN 'error'
        WHEN age_seconds > 21600 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'raw_orders' AS source_table, max(_etl_loaded_at) AS max_loaded_at FROM raw_orders
    UNION ALL
    SELECT 'raw_payments', max(_batched_at) FROM raw_payments
)
