WITH versions AS (
    SELECT * REPLACE (coalesce(region, 'region') AS region) FROM spend_versions
    WHERE start_date IS NOT NULL AND resource_group IS NOT NULL AND source_system IS NOT NULL
), states AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY start_date, resource_group, source_system, region, updated_at
        ORDER BY snapshot_ts DESC NULLS LAST, end_date NULLS LAST, tags NULLS LAST,
                 amount DESC NULLS LAST) = 1
), begun AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY start_date, resource_group, source_system, region
                       ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1
         OR lag(end_date) OVER history IS DISTINCT FROM end_date
         OR lag(amount) OVER history IS DISTINCT FROM amount
         OR lag(tags) OVER history IS DISTINCT FROM tags
)
SELECT start_date, resource_group, source_system, region, end_date, amount, tags,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY start_date, resource_group, source_system, region
                              ORDER BY updated_at) AS valid_to
FROM begun
