WITH starts AS (
    SELECT * FROM hook_calls
    WHERE hook = 'model_start' AND model_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY called_at DESC, call_id DESC)
),
ends AS (
    SELECT * FROM hook_calls
    WHERE hook = 'model_end' AND model_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY called_at DESC, call_id DESC)
),
points AS (
    SELECT coalesce(s.materialization, 'view') AS materialization,
        coalesce(s.full_refresh, false) AS full_refresh, ln(e.model_rows + 1) AS x,
        ln((epoch_us(e.called_at) - epoch_us(s.called_at)) / 1e6) AS y
    FROM starts s JOIN ends e USING (run_id, model_name)
    WHERE e.called_at > s.called_at AND e.model_rows >= 0
)
SELECT materialization, full_refresh, count(*) AS build_count,
    if(count(DISTINCT x) = 1, 0, regr_slope(y, x)) AS slope,
    if(count(DISTINCT x) = 1, avg(y), regr_intercept(y, x)) AS intercept
FROM points
GROUP BY ALL
