WITH resp AS (
    SELECT response_id, any_value(account) AS account, any_value(fetched_at) AS fetched_at,
           any_value(body) AS body
    FROM aws_cost_responses GROUP BY response_id
), ok AS (
    SELECT * FROM resp
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), days AS (
    SELECT response_id, account, fetched_at,
           unnest(json_extract(body, '$.ResultsByTime[*]')) AS d
    FROM ok
), grp AS (
    SELECT response_id, account, fetched_at, d,
           unnest(json_extract(d, '$.Groups[*]')) AS g
    FROM days
), flat AS (
    SELECT response_id, account AS source_system, fetched_at,
           TRY_CAST(json_extract_string(d, '$.TimePeriod.Start') AS DATE) AS start_date,
           TRY_CAST(json_extract_string(d, '$.TimePeriod.End') AS DATE) AS end_date,
           json_extract_string(g, '$.Keys[0]') AS resource_group,
           json_extract_string(g, '$.Keys[1]') AS region,
           json_extract_string(g, '$.Metrics.BlendedCost.Amount') AS amount_text,
           json_extract_string(g, '$.Metrics.BlendedCost.Unit') AS unit,
           TRY_CAST(json_extract_string(d, '$.Estimated') AS BOOLEAN) AS estimated
    FROM grp
)
SELECT response_id, source_system, fetched_at, start_date, end_date, resource_group, region,
       TRY_CAST(amount_text AS DECIMAL(28,10)) AS amount, unit, estimated
FROM flat
WHERE NOT (amount_text IS NOT NULL AND TRY_CAST(amount_text AS DECIMAL(28,10)) IS NULL)
  AND resource_group IS NOT NULL AND length(resource_group) <= 40
  AND (region IS NULL OR length(region) <= 20)
  AND length(source_system) <= 10
