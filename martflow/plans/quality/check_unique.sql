SELECT 'stg_customers' AS model_name, 'customer_id' AS column_name, id AS key_value,
    count(*) AS row_count
FROM raw_customers GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'stg_orders', 'order_id', id, count(*) FROM raw_orders GROUP BY id HAVING count(id) > 1
