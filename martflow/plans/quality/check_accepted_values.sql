SELECT status AS order_status, count(*) AS row_count
FROM raw_orders
WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY status
