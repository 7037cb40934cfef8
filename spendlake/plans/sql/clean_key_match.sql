SELECT coalesce(c.start_date, u.start_date) AS start_date,
       coalesce(c.resource_group, u.resource_group) AS resource_group,
       coalesce(c.source_system, u.source_system) AS source_system,
       coalesce(c.region, u.region) AS region,
       CASE WHEN c.id IS NOT NULL AND u.start_date IS NOT NULL THEN 'update'
            WHEN u.start_date IS NOT NULL THEN 'insert' ELSE 'untouched' END AS action,
       c.amount AS old_amount, u.amount AS new_amount,
       (c.id IS NOT NULL AND u.start_date IS NOT NULL AND c.amount IS DISTINCT FROM u.amount)
         AS amount_changed
FROM spend_current c
FULL OUTER JOIN {{latest_spend_per_key}} u
  ON c.start_date = u.start_date AND c.resource_group = u.resource_group
 AND c.source_system = u.source_system AND c.region = u.region
