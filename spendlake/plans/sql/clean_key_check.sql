SELECT id, start_date, resource_group, source_system, region, 'null_key' AS problem,
       CAST(1 AS BIGINT) AS occurrences
FROM spend_current
WHERE start_date IS NULL OR resource_group IS NULL OR source_system IS NULL OR region IS NULL
UNION ALL
SELECT id, start_date, resource_group, source_system, region, 'duplicate_key', n
FROM (SELECT *, count(*) OVER (PARTITION BY start_date, resource_group, source_system, region) AS n
      FROM spend_current
      WHERE start_date IS NOT NULL AND resource_group IS NOT NULL AND source_system IS NOT NULL
        AND region IS NOT NULL)
WHERE n > 1
