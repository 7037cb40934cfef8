WITH aws_cost_responses AS (
    SELECT * FROM main.aws_cost_responses
    WHERE account = 'aws_00_0' AND run_date = DATE '2024-03-20'
), u AS (
    SELECT start_date, end_date, resource_group, amount, source_system,
           CAST(NULL AS VARCHAR) AS tags, region
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_system, start_date, resource_group, region
            ORDER BY fetched_at DESC, response_id DESC, amount DESC NULLS LAST) AS rn
        FROM (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM {{aws_group_rows}})
    ) WHERE rn = 1
)
SELECT CASE WHEN c.id IS NOT NULL THEN c.created_at ELSE TIMESTAMPTZ '2024-04-02 02:00:00+00' END
         AS created_at,
       CASE WHEN u.start_date IS NOT NULL THEN TIMESTAMPTZ '2024-04-02 02:00:00+00'
            ELSE c.updated_at END AS updated_at,
       coalesce(c.start_date, u.start_date) AS start_date,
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
