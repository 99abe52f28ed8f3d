SELECT 'stg_customers' AS model_name, 'customer_id' AS column_name, first_name, last_name
FROM raw_customers WHERE id IS NULL
UNION ALL BY NAME
SELECT 'stg_orders' AS model_name, 'order_id' AS column_name, user_id AS customer_id, order_date,
    status AS order_status
FROM raw_orders WHERE id IS NULL
