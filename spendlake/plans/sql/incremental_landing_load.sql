WITH u AS (
    SELECT * FROM {{aws_full_rebuild}}
    UNION ALL
    SELECT * FROM {{gcp_full_rebuild_lossless}}
)
SELECT coalesce(c.start_date, u.start_date) AS start_date,
       CASE WHEN c.id IS NOT NULL THEN c.end_date ELSE u.end_date END AS end_date,
       coalesce(c.resource_group, u.resource_group) AS resource_group,
       CASE WHEN u.start_date IS NOT NULL THEN u.amount ELSE c.amount END AS amount,
       coalesce(c.source_system, u.source_system) AS source_system,
       CASE WHEN c.id IS NOT NULL THEN c.tags ELSE u.tags END AS tags,
       coalesce(c.region, u.region) AS region
FROM spend_current c
FULL OUTER JOIN u
  ON c.start_date = u.start_date AND c.resource_group = u.resource_group
 AND c.source_system = u.source_system AND c.region = u.region
