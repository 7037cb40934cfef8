WITH r AS (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM {{aws_group_rows}}),
k AS (
    SELECT source_system, start_date, resource_group, region,
           count(DISTINCT response_id) AS snapshots,
           count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END)
             AS distinct_amounts,
           arg_min(amount, (fetched_at, response_id)) AS first_amount,
           arg_max(amount, (fetched_at, response_id)) AS last_amount
    FROM r GROUP BY ALL
)
SELECT *, CAST(last_amount - first_amount AS DECIMAL(29,10)) AS delta
FROM k WHERE distinct_amounts > 1
