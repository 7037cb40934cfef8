WITH resp AS (
    SELECT response_id, any_value(account) AS account, any_value(body) AS body
    FROM aws_cost_responses GROUP BY response_id
), days AS (
    SELECT account, TRY_CAST(json_extract_string(d, '$.TimePeriod.Start') AS DATE) AS day,
           coalesce(json_array_length(d, '$.Groups'), 0) AS n
    FROM (SELECT account, unnest(json_extract(body, '$.ResultsByTime[*]')) AS d FROM resp
          WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')
), cal AS (
    SELECT a.account, CAST(g.day AS DATE) AS day
    FROM (SELECT DISTINCT account FROM aws_cost_responses) a,
         generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) g(day)
), m AS (SELECT account, day, max(n) AS n FROM days GROUP BY ALL)
SELECT cal.account, cal.day,
       CASE WHEN m.n IS NULL THEN 'not_covered' ELSE 'empty' END AS reason
FROM cal LEFT JOIN m USING (account, day)
WHERE m.n IS NULL OR m.n = 0
