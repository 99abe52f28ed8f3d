WITH files AS (
    SELECT DISTINCT *, string_split_regex(file_text, '\r?\n') AS texts
    FROM landing_files WHERE dataset = 'customers'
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
)
SELECT file_path, line_no, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS first_name, f[3] AS last_name
FROM typed
WHERE len(f) = 3 AND is_integer[1]
