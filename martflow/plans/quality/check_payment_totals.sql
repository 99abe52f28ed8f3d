SELECT orderid AS order_id, sum(amount)::BIGINT AS total_amount
FROM raw_payments
GROUP BY orderid
HAVING total_amount < 0
