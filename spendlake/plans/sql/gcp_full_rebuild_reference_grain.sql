SELECT start_date, end_date, resource_group, amount, source_system, tags, region
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_date, resource_group, source_system, region
        ORDER BY end_date ASC NULLS LAST, tags ASC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM (
        SELECT * REPLACE (coalesce(region, 'region') AS region)
        FROM {{gcp_daily_rollup_reference}}
        WHERE resource_group IS NOT NULL AND length(resource_group) <= 40
          AND (region IS NULL OR length(region) <= 20) AND (tags IS NULL OR length(tags) <= 20)
    )
)
WHERE rn = 1
