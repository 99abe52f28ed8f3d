SELECT * RENAME (id AS order_id, user_id AS customer_id, status AS order_status) FROM raw_orders
