SELECT orderid AS order_id, sum(amount)::BIGINT AS total_amount, count(*) AS payment_rows,
    max(_batched_at) AS last_batched_at
FROM raw_payments
GROUP BY orderid
HAVING total_amount < 0
