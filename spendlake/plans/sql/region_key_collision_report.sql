WITH v AS (SELECT * FROM spend_versions
           WHERE start_date IS NOT NULL AND resource_group IS NOT NULL AND source_system IS NOT NULL),
c AS (SELECT start_date, resource_group, source_system,
             count(*) FILTER (WHERE region IS NULL) AS null_rows,
             count(*) FILTER (WHERE region = 'region') AS literal_rows
      FROM v GROUP BY ALL)
SELECT c.*, l.amount AS latest_amount
FROM c LEFT JOIN {{latest_spend_per_key}} l
  ON l.start_date = c.start_date AND l.resource_group = c.resource_group
 AND l.source_system = c.source_system AND l.region = 'region'
WHERE null_rows > 0 AND literal_rows > 0
