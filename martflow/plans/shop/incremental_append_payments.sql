SELECT id AS payment_id, orderid AS order_id, amount, created AS created_at, _batched_at,
    1 + (_batched_at >= '2025-04-01')::BIGINT + (_batched_at >= '2025-07-01')::BIGINT
        + (_batched_at >= '2025-10-01')::BIGINT AS run_no
FROM raw_payments
