SELECT c.id AS customer_id, c.first_name, c.last_name,
    (SELECT min(order_date) FROM raw_orders WHERE user_id = c.id) AS first_order_date,
    (SELECT max(order_date) FROM raw_orders WHERE user_id = c.id) AS most_recent_order_date,
    (SELECT count(o.id) FROM raw_orders o WHERE user_id = c.id) AS number_of_orders
FROM raw_customers c
