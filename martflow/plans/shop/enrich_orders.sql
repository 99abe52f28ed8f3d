WITH tiers AS (
    SELECT customer_id, extracted_at, max(tier) AS tier
    FROM tier_extracts
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT * FROM tiers
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR tier IS DISTINCT FROM lag(tier) OVER w
)
SELECT o.id AS order_id, user_id AS customer_id, order_date, status AS order_status,
    first_name || ' ' || last_name AS customer_name, status_display_name, tier AS historical_tier
FROM raw_orders o
LEFT JOIN raw_customers c ON c.id = user_id
LEFT JOIN status_mapping ON status_code = status
LEFT JOIN versions v ON v.customer_id = user_id
