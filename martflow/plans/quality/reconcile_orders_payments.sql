SELECT o.id AS order_id, 'no_payment' AS finding, count(*) AS row_count,
    min(_etl_loaded_at) AS first_loaded_at, NULL::BIGINT AS amount
FROM raw_orders o ANTI JOIN raw_payments ON orderid = o.id
WHERE o.id IS NOT NULL
GROUP BY o.id
UNION ALL
SELECT orderid, 'no_order', count(*), min(_batched_at), sum(amount)::BIGINT
FROM raw_payments ANTI JOIN raw_orders o ON orderid = o.id
WHERE orderid IS NOT NULL
GROUP BY orderid
