WITH current_orders AS (
    SELECT * FROM raw_orders
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY _etl_loaded_at DESC, status DESC NULLS LAST, user_id DESC NULLS LAST,
            order_date DESC NULLS LAST)
)
SELECT user_id AS customer_id, count(DISTINCT o.id) AS total_orders,
    coalesce(sum(amount), 0)::BIGINT AS total_spent
FROM current_orders o LEFT JOIN raw_payments ON orderid = o.id
GROUP BY user_id
