WITH l AS (SELECT source_system, max(updated_at) AS last_updated_at
           FROM spend_current GROUP BY source_system)
SELECT c.source_system, count(*) AS rows, min(start_date) AS first_day,
       max(start_date) AS last_day, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       any_value(l.last_updated_at) AS last_updated_at,
       count(*) FILTER (WHERE c.updated_at = l.last_updated_at) AS rows_in_last_write
FROM spend_current c JOIN l USING (source_system)
GROUP BY c.source_system
