SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_customers', 'not_null', 'customer_id',
        (SELECT count(*) FROM raw_customers WHERE id IS NULL)),
    ('stg_customers', 'unique', 'customer_id',
        (SELECT count(id) FROM (SELECT id FROM raw_customers GROUP BY id HAVING count(*) > 1))),
    ('stg_orders', 'not_null', 'order_id', (SELECT count(*) FROM raw_orders WHERE id IS NULL)),
    ('stg_orders', 'unique', 'order_id',
        (SELECT count(id) FROM (SELECT id FROM raw_orders GROUP BY id HAVING count(*) > 1))),
    ('stg_orders', 'accepted_values', 'order_status',
        (SELECT count(DISTINCT status) FROM raw_orders
        WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'))),
    ('stg_orders', 'relationships', 'customer_id',
        (SELECT count(user_id) FROM raw_orders ANTI JOIN raw_customers c ON c.id = user_id)),
    ('stg_payments', 'total_not_negative', 'amount',
        (SELECT count(*) FROM (SELECT 1 FROM raw_payments GROUP BY orderid HAVING sum(amount) < 0)))
) t(model_name, test_name, column_name, failures)
