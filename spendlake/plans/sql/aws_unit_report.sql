WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_system, start_date, resource_group, coalesce(region, 'region')
            ORDER BY fetched_at DESC, response_id DESC, amount DESC NULLS LAST) AS rn
        FROM {{aws_group_rows}}) WHERE rn = 1
), u AS (
    SELECT source_system AS account, unit, count(*) AS rows,
           CAST(sum(amount) AS DECIMAL(38,10)) AS amount, min(start_date) AS first_day,
           max(start_date) AS last_day
    FROM w GROUP BY source_system, unit
)
SELECT u.*, count(*) OVER (PARTITION BY account) AS units FROM u
