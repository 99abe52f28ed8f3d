WITH checked AS (
    SELECT *, _etl_loaded_at::DATE AS load_date,
        row_number() OVER (PARTITION BY id ORDER BY _etl_loaded_at) AS load_no,
        NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = user_id) AS unknown_customer
    FROM raw_orders
)
SELECT load_date, count(*) AS row_count,
    count(*) FILTER (id IS NULL) AS null_ids,
    count(id) FILTER (load_no > 1) AS repeated_ids,
    count(*) FILTER (status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
        AS bad_statuses,
    count(user_id) FILTER (unknown_customer) AS orphans,
    count(*) FILTER (order_date < load_date - 1) AS late_rows
FROM checked
GROUP BY load_date
