WITH u AS (
    SELECT file_path, line_no, any_value(line) AS line FROM gcp_export_lines GROUP BY ALL
), c AS (
    SELECT u.file_path,
           CASE WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'blank'
                WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'invalid_json'
                ELSE 'valid' END AS state,
           CAST(TRY_CAST(regexp_replace(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.usage_start_time') END,
                '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS DATE) AS day
    FROM u
), f AS (
    SELECT file_path, count(*) AS rows, min(landed_at) AS landed_at
    FROM gcp_export_lines GROUP BY file_path
)
SELECT f.file_path,
       strptime(regexp_extract(f.file_path, 'folder1/([0-9]{8})', 1), '%Y%m%d')::DATE AS export_date,
       CAST(regexp_extract(f.file_path, 'folder1/[0-9]{8}([0-9]{12})', 1) AS BIGINT) AS shard,
       f.landed_at, f.rows, count(*) AS lines,
       count(*) FILTER (WHERE state = 'blank') AS blank,
       count(*) FILTER (WHERE state = 'invalid_json') AS invalid,
       min(day) FILTER (WHERE state = 'valid') AS first_usage_date,
       max(day) FILTER (WHERE state = 'valid') AS last_usage_date,
       count(*) FILTER (WHERE state = 'valid' AND day <
           strptime(regexp_extract(f.file_path, 'folder1/([0-9]{8})', 1), '%Y%m%d')::DATE - 1)
         AS late_lines
FROM f JOIN c USING (file_path)
GROUP BY f.file_path, f.landed_at, f.rows
