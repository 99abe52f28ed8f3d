WITH tiers AS (
    SELECT customer_id, extracted_at, max(tier) AS tier
    FROM tier_extracts
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT id AS order_id, user_id AS customer_id, order_date, tier, extracted_at
FROM raw_orders
ASOF LEFT JOIN tiers t ON t.customer_id = user_id AND extracted_at < order_date + INTERVAL 1 DAY
