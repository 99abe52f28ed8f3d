WITH current_orders AS (
    SELECT * FROM raw_orders
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY _etl_loaded_at DESC, status DESC NULLS LAST, user_id DESC NULLS LAST,
            order_date DESC NULLS LAST)
)
SELECT 'stg_customers' AS model_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'stg_orders', count(*) FROM raw_orders
UNION ALL SELECT 'stg_payments', count(*) FROM raw_payments
UNION ALL SELECT 'dim_customers', count(*) FROM raw_customers
UNION ALL SELECT 'fct_orders', count(DISTINCT id) FROM raw_orders
UNION ALL SELECT 'customer_metrics', count(*) FROM (SELECT DISTINCT user_id FROM current_orders)
