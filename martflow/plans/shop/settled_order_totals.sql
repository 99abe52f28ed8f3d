WITH current_payments AS (
    SELECT *, lower(trim(status, ' ')) AS state FROM raw_payments
    QUALIFY id IS NULL OR 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY _batched_at DESC, status DESC NULLS LAST, amount DESC NULLS LAST,
            orderid DESC NULLS LAST)
)
SELECT orderid AS order_id,
    coalesce(sum(if(state = 'success', amount, 0)), 0)::BIGINT AS paid,
    coalesce(sum(if(state = 'refund', amount, 0)), 0)::BIGINT AS refunded,
    coalesce(sum(if(state = 'pending', amount, 0)), 0)::BIGINT AS pending,
    coalesce(sum(if(state = 'fail', amount, 0)), 0)::BIGINT AS failed,
    (coalesce(sum(amount), 0) - paid - refunded - pending - failed)::BIGINT AS other,
    paid + refunded AS net_amount
FROM current_payments
GROUP BY orderid
