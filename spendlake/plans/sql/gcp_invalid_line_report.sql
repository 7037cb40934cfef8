WITH u AS (
    SELECT file_path, line_no, any_value(line) AS line FROM gcp_export_lines GROUP BY ALL
), c AS (
    SELECT file_path,
           CASE WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'blank'
                WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'invalid_json'
                ELSE 'valid' END AS state,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.service.description') END AS svc,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.location.region') END AS reg,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.project.id') END AS prj
    FROM u
), r AS (
    SELECT file_path, state AS reason FROM c WHERE state <> 'valid'
    UNION ALL SELECT file_path, 'null_service' FROM c WHERE state = 'valid' AND svc IS NULL
    UNION ALL SELECT file_path, 'service_too_long' FROM c WHERE state = 'valid' AND length(svc) > 40
    UNION ALL SELECT file_path, 'region_too_long' FROM c WHERE state = 'valid' AND length(reg) > 20
    UNION ALL SELECT file_path, 'project_too_long' FROM c WHERE state = 'valid' AND length(prj) > 20
)
SELECT file_path, reason, count(*) AS lines FROM r GROUP BY ALL
