WITH a AS (
    SELECT response_id, any_value(account) AS account, any_value(fetched_at) AS fetched_at,
           any_value(object_key) AS object_key, any_value(body) AS body
    FROM aws_cost_responses GROUP BY response_id
), g AS (
    SELECT file_path, line_no, any_value(landed_at) AS landed_at, any_value(line) AS line
    FROM gcp_export_lines GROUP BY file_path, line_no
)
SELECT fetched_at AS created_at, fetched_at AS updated_at, body AS raw_data,
       account AS source_system, object_key AS origin, CAST(NULL AS BIGINT) AS line_no,
       coalesce(json_valid(body), false) AS valid_json
FROM a
UNION ALL
SELECT landed_at, landed_at, line, 'gcloud', file_path, line_no, json_valid(line)
FROM g WHERE line IS NOT NULL AND NOT regexp_matches(line, '^\s*$')
