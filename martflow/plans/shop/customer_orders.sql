SELECT user_id AS customer_id, min(order_date) AS first_order_date,
    max(order_date) AS most_recent_order_date, count(id) AS number_of_orders
FROM raw_orders
GROUP BY user_id
