WITH covering AS (
    SELECT account, response_id, fetched_at, CAST(d ->> '$.TimePeriod.Start' AS DATE) AS day, d
    FROM (SELECT DISTINCT response_id, account, fetched_at,
                 unnest(json_extract(body, '$.ResultsByTime[*]')) AS d
          FROM aws_cost_responses WHERE json_valid(body) AND json_type(body) = 'OBJECT')
), newest AS (
    SELECT * FROM covering
    QUALIFY rank() OVER (PARTITION BY account, day ORDER BY fetched_at DESC, response_id DESC) = 1
), reported AS (
    SELECT account, day, g ->> '$.Keys[0]' AS service, coalesce(g ->> '$.Keys[1]', 'region') AS region
    FROM (SELECT account, day, unnest(json_extract(d, '$.Groups[*]')) AS g FROM newest)
), spend AS (
    SELECT * REPLACE (coalesce(region, 'region') AS region) FROM {{aws_group_rows}}
    QUALIFY row_number() OVER (
        PARTITION BY source_system, start_date, resource_group, coalesce(region, 'region')
        ORDER BY fetched_at DESC, response_id DESC, amount DESC NULLS LAST) = 1
)
SELECT s.start_date, s.resource_group, s.source_system, s.region, s.amount,
       s.fetched_at AS last_reported_at, n.response_id AS newest_response_id
FROM spend s
JOIN (SELECT DISTINCT account, day, response_id FROM newest) n
  ON n.account = s.source_system AND n.day = s.start_date
WHERE NOT EXISTS (SELECT 1 FROM reported r
                  WHERE r.account = s.source_system AND r.day = s.start_date
                    AND r.service = s.resource_group AND r.region = s.region)
