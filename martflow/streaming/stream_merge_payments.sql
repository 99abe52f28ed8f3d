SELECT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method,
    status AS payment_status, amount, created AS created_at, _batched_at
FROM raw_payments
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY _batched_at DESC, status DESC NULLS LAST, amount DESC NULLS LAST,
        orderid DESC NULLS LAST, paymentmethod DESC NULLS LAST, created DESC NULLS LAST)
