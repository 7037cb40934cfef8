SELECT start_date, end_date, resource_group, amount, source_system, tags, region
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_date, resource_group, source_system, region
        ORDER BY updated_at DESC NULLS LAST, snapshot_ts DESC NULLS LAST, end_date ASC NULLS LAST,
                 tags ASC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM spend_versions
          WHERE start_date IS NOT NULL AND resource_group IS NOT NULL
            AND source_system IS NOT NULL
            AND updated_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00')
)
WHERE rn = 1
