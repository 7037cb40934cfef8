SELECT start_date, end_date, resource_group, amount, source_system,
       CAST(NULL AS VARCHAR) AS tags, region
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_system, start_date, resource_group, region
        ORDER BY fetched_at DESC, response_id DESC, amount DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM {{aws_group_rows}})
)
WHERE rn = 1
