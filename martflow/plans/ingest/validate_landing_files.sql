WITH files AS (
    SELECT DISTINCT *, string_split_regex(file_text, '\r?\n') AS texts
    FROM landing_files WHERE dataset IN ('customers', 'orders', 'payments')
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
checked AS (
    SELECT file_path, line_no,
        len(f) = CASE dataset WHEN 'customers' THEN 3 WHEN 'orders' THEN 4 ELSE 6 END AS fits,
        is_integer[1] AND CASE dataset
            WHEN 'customers' THEN true
            WHEN 'orders' THEN is_integer[2] AND is_date[3]
            ELSE is_integer[2] AND is_integer[5] AND is_date[6]
        END AS converts
    FROM typed
)
SELECT file_path, dataset, count(line_no) AS data_lines,
    count(*) FILTER (NOT fits) AS wrong_width,
    count(*) FILTER (fits AND NOT converts) AS bad_values,
    min(line_no) FILTER (NOT (fits AND converts)) AS first_bad_line,
    if(first_bad_line IS NULL, 'pass', 'fail') AS status
FROM files LEFT JOIN checked USING (file_path)
GROUP BY file_path, dataset
