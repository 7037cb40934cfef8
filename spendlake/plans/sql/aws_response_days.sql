WITH resp AS (
    SELECT response_id, any_value(account) AS account, any_value(run_date) AS run_date,
           any_value(body) AS body
    FROM aws_cost_responses GROUP BY response_id
), days AS (
    SELECT response_id, account, run_date, unnest(json_extract(body, '$.ResultsByTime[*]')) AS d
    FROM resp WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT response_id, account AS source_system, run_date,
       TRY_CAST(json_extract_string(d, '$.TimePeriod.Start') AS DATE) AS start_date,
       TRY_CAST(json_extract_string(d, '$.TimePeriod.End') AS DATE) AS end_date,
       TRY_CAST(json_extract_string(d, '$.Estimated') AS BOOLEAN) AS estimated,
       CAST(coalesce(json_array_length(d, '$.Groups'), 0) AS INTEGER) AS groups
FROM days
