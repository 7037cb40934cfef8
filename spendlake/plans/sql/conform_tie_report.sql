WITH v AS (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM spend_versions
           WHERE start_date IS NOT NULL AND resource_group IS NOT NULL AND source_system IS NOT NULL),
t AS (SELECT *, max(updated_at) OVER (PARTITION BY start_date, resource_group, source_system, region)
                  AS newest FROM v),
g AS (SELECT start_date, resource_group, source_system, region, newest AS updated_at,
             count(*) AS tied,
             count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END)
               AS distinct_amounts
      FROM t WHERE updated_at = newest GROUP BY ALL)
SELECT g.*, l.amount AS chosen_amount
FROM g JOIN {{latest_spend_per_key}} l USING (start_date, resource_group, source_system, region)
WHERE tied >= 2 AND distinct_amounts >= 2
