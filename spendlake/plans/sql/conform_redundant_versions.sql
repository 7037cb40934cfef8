WITH v AS (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM spend_versions
           WHERE start_date IS NOT NULL AND resource_group IS NOT NULL AND source_system IS NOT NULL),
o AS (SELECT *,
        lag(end_date) OVER w AS pe, lag(amount) OVER w AS pa, lag(tags) OVER w AS pt,
        row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY start_date, resource_group, source_system, region
                          ORDER BY updated_at ASC NULLS FIRST, snapshot_ts ASC NULLS FIRST, id))
SELECT start_date, resource_group, source_system, region, count(*) AS versions,
       count(*) FILTER (WHERE rn > 1 AND end_date IS NOT DISTINCT FROM pe
                        AND amount IS NOT DISTINCT FROM pa AND tags IS NOT DISTINCT FROM pt)
         AS redundant
FROM o GROUP BY ALL HAVING redundant > 0
