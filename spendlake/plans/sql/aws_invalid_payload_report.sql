WITH resp AS (
    SELECT response_id, any_value(account) AS account, any_value(body) AS body
    FROM aws_cost_responses GROUP BY response_id
), whole AS (
    SELECT response_id,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json' END
             AS reason, account, CAST(1 AS BIGINT) AS items
    FROM resp
), grp AS (
    SELECT response_id, account, unnest(json_extract(d, '$.Groups[*]')) AS g
    FROM (SELECT response_id, account, unnest(json_extract(body, '$.ResultsByTime[*]')) AS d
          FROM resp WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')
), flat AS (
    SELECT response_id, account,
           json_extract_string(g, '$.Keys[0]') AS svc, json_extract_string(g, '$.Keys[1]') AS reg,
           json_extract_string(g, '$.Metrics.BlendedCost.Amount') AS amt
    FROM grp
), reasons AS (
    SELECT response_id, account, 'bad_amount' AS reason FROM flat
      WHERE amt IS NOT NULL AND TRY_CAST(amt AS DECIMAL(28,10)) IS NULL
    UNION ALL SELECT response_id, account, 'null_service' FROM flat WHERE svc IS NULL
    UNION ALL SELECT response_id, account, 'service_too_long' FROM flat WHERE length(svc) > 40
    UNION ALL SELECT response_id, account, 'region_too_long' FROM flat WHERE length(reg) > 20
    UNION ALL SELECT response_id, account, 'source_too_long' FROM flat WHERE length(account) > 10
)
SELECT * FROM whole WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, reason, any_value(account), count(*) FROM reasons GROUP BY response_id, reason
