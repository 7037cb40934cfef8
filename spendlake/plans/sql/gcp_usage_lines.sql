WITH u AS (
    SELECT file_path, line_no, any_value(landed_at) AS landed_at, any_value(line) AS line
    FROM gcp_export_lines GROUP BY file_path, line_no
), v AS (
    SELECT * FROM u
    WHERE line IS NOT NULL AND NOT regexp_matches(line, '^\s*$')
      AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT file_path, line_no, landed_at,
       TRY_CAST(regexp_replace(json_extract_string(line, '$.usage_start_time'),
                               '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS usage_start,
       TRY_CAST(regexp_replace(json_extract_string(line, '$.usage_end_time'),
                               '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS usage_end,
       json_extract_string(line, '$.service.description') AS service,
       json_extract_string(line, '$.project.id') AS project,
       json_extract_string(line, '$.location.region') AS region,
       json_extract_string(line, '$.sku.id') AS sku,
       TRY_CAST(json_extract_string(line, '$.cost') AS DECIMAL(28,10)) AS cost,
       json_extract_string(line, '$.currency') AS currency,
       json_extract_string(line, '$.export_time') AS export_time
FROM v
