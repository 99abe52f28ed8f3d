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
SELECT customer_id, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to, tier
FROM versions
