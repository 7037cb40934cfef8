WITH f AS (
    SELECT usage_start, service, project, sku, region, landed_at, sum(cost) AS cost
    FROM {{gcp_usage_lines}} GROUP BY ALL
)
SELECT usage_start, service, project, sku, region, count(*) AS files,
       CAST(arg_min(cost, landed_at) AS DECIMAL(38,10)) AS first_cost,
       CAST(arg_max(cost, landed_at) AS DECIMAL(38,10)) AS final_cost,
       CAST(arg_max(cost, landed_at) - arg_min(cost, landed_at) AS DECIMAL(38,10)) AS delta
FROM f GROUP BY usage_start, service, project, sku, region HAVING count(*) > 1
