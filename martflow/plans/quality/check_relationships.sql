SELECT id AS order_id, user_id AS customer_id, order_date, status AS order_status
FROM raw_orders
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = user_id)
