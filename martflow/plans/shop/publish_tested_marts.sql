WITH runs(run_no, loaded_before) AS (VALUES (1, TIMESTAMP '2025-07-01'), (2, 'infinity')),
orders AS (SELECT * FROM runs JOIN raw_orders ON _etl_loaded_at < loaded_before),
payments AS (SELECT * FROM runs JOIN raw_payments ON _batched_at < loaded_before),
candidates AS (
    SELECT run_no, 'dim_customers' AS model_name, id,
        (SELECT count(o.id) FROM orders o WHERE o.run_no = r.run_no AND user_id = c.id) AS measure
    FROM runs r, raw_customers c
    UNION ALL
    SELECT DISTINCT run_no, 'fct_orders', id,
        (SELECT sum(amount) FROM payments p WHERE p.run_no = o.run_no AND orderid = o.id)
    FROM orders o WHERE id IS NOT NULL
),
by_key AS (
    SELECT run_no, model_name, id, count(*) AS n, sum(measure) AS measure
    FROM candidates GROUP BY ALL
),
tested AS (
    SELECT run_no, model_name, coalesce(sum(n), 0)::BIGINT AS rows_built,
        coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
        count(id) FILTER (n > 1) AS repeated_keys, coalesce(sum(measure), 0)::BIGINT AS total,
        if(null_keys + repeated_keys = 0, 'published', if(run_no = 1, 'warned', 'held')) AS outcome
    FROM runs CROSS JOIN (VALUES ('dim_customers'), ('fct_orders')) models(model_name)
    LEFT JOIN by_key USING (run_no, model_name)
    GROUP BY run_no, model_name
)
SELECT run_no, model_name, lag(rows_built, 1, 0) OVER w AS rows_before, rows_built, null_keys,
    repeated_keys, outcome, if(outcome = 'held', lag(rows_built) OVER w, rows_built) AS rows_after,
    if(outcome = 'held', lag(total) OVER w, total) AS published_total
FROM tested
WINDOW w AS (PARTITION BY model_name ORDER BY run_no)
