SELECT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method,
    status AS payment_status, amount,
    TRY_CAST(amount::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)) AS amount_dollars,
    created AS created_at, _batched_at
FROM raw_payments
