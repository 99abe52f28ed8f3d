WITH files AS (
    SELECT DISTINCT *, string_split_regex(file_text, '\r?\n') AS texts
    FROM landing_files
),
lines AS (
    SELECT file_path, dataset, arrived_at, line_no,
        [nullif(field, '') FOR field IN string_split(line, ',')] AS f
    FROM (SELECT file_path, dataset, arrived_at, unnest(texts) AS line,
        generate_subscripts(texts, 1) AS line_no FROM files)
    WHERE line_no > 1 AND line <> ''
),
typed AS (
    SELECT *,
        [x IS NULL OR (x SIMILAR TO '-?[0-9]+' AND TRY_CAST(x AS BIGINT) IS NOT NULL)
            FOR x IN f] AS is_integer,
        [x IS NULL OR (length(x) = 10 AND TRY_CAST(x AS DATE)::VARCHAR IS NOT DISTINCT FROM x)
            FOR x IN f] AS is_date
    FROM lines
),
loaded_customers AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS first_name, f[3] AS last_name
    FROM typed
    WHERE dataset = 'customers' AND len(f) = 3 AND is_integer[1]
),
loaded_orders AS (
    SELECT f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS user_id, TRY_CAST(f[3] AS DATE) AS order_date
    FROM typed
    WHERE dataset = 'orders' AND len(f) = 4 AND is_integer[1] AND is_integer[2] AND is_date[3]
)
SELECT c.id AS customer_id, c.first_name, c.last_name,
    (SELECT min(order_date) FROM loaded_orders WHERE user_id = c.id) AS first_order_date,
    (SELECT max(order_date) FROM loaded_orders WHERE user_id = c.id) AS most_recent_order_date,
    (SELECT count(o.id) FROM loaded_orders o WHERE user_id = c.id) AS number_of_orders
FROM loaded_customers c
