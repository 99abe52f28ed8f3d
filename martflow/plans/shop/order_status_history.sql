WITH loads AS (
    SELECT id AS order_id, _etl_loaded_at AS valid_from, max(status) AS order_status
    FROM raw_orders
    WHERE id IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, valid_from,
    lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to, order_status
FROM changes
