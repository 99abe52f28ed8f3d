WITH current_orders AS (
    SELECT * FROM raw_orders
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY _etl_loaded_at DESC, status DESC NULLS LAST, user_id DESC NULLS LAST,
            order_date DESC NULLS LAST)
)
SELECT * RENAME (id AS order_id, user_id AS customer_id, status AS order_status)
FROM current_orders
WHERE status IS DISTINCT FROM 'cancelled'
