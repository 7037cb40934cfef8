WITH lines AS (
    SELECT DISTINCT file_path, line_no, landed_at, line FROM gcp_credit_lines
    WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
), charges AS (
    SELECT landed_at,
           TRY_CAST(regexp_replace(line ->> '$.usage_start_time',
                                   '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS usage_start,
           line ->> '$.service.description' AS service, line ->> '$.project.id' AS project,
           line ->> '$.sku.id' AS sku, line ->> '$.location.region' AS region,
           line ->> '$.cost_type' AS cost_type, line ->> '$.currency' AS currency,
           TRY_CAST(line ->> '$.cost' AS DECIMAL(28,10)) AS cost,
           list_transform(json_extract_string(line, '$.credits[*].amount'),
                          lambda x: coalesce(TRY_CAST(x AS DECIMAL(28,10)), 0)) AS credits,
           coalesce(json_array_length(line, '$.credits'), 0) AS credit_count
    FROM lines
), newest AS (
    SELECT * FROM charges
    QUALIFY landed_at = max(landed_at) OVER (
        PARTITION BY usage_start, service, project, sku, region, cost_type)
)
SELECT project, CAST(date_trunc('month', usage_start) AS DATE) AS month, currency,
       coalesce(sum(cost) FILTER (cost_type IS DISTINCT FROM 'adjustment'), 0) AS usage_cost,
       coalesce(sum(cost) FILTER (cost_type = 'adjustment'), 0) AS adjustments,
       coalesce(sum(CAST(list_sum(credits) AS DECIMAL(38,10))), 0) AS credits,
       CAST(sum(credit_count) AS BIGINT) AS credit_count
FROM newest GROUP BY ALL
