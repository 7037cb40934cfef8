WITH r AS (
    SELECT g.* REPLACE (coalesce(g.region, 'region') AS region), x.run_date
    FROM {{aws_group_rows}} g
    JOIN (SELECT DISTINCT response_id, run_date FROM aws_cost_responses) x USING (response_id)
), k AS (
    SELECT source_system, start_date, resource_group, region,
           arg_max(run_date, (fetched_at, response_id, amount)) AS winner_run_date,
           arg_max(amount, (fetched_at, response_id, amount)) AS winner_amount,
           max(run_date) AS newest_run_date
    FROM r GROUP BY ALL
), n AS (
    SELECT r.source_system, r.start_date, r.resource_group, r.region,
           arg_max(r.amount, (r.fetched_at, r.response_id, r.amount)) AS newest_amount
    FROM r JOIN k USING (source_system, start_date, resource_group, region)
    WHERE r.run_date = k.newest_run_date GROUP BY ALL
)
SELECT k.source_system, k.start_date, k.resource_group, k.region, winner_run_date, winner_amount,
       newest_run_date, newest_amount
FROM k JOIN n USING (source_system, start_date, resource_group, region)
WHERE newest_run_date > winner_run_date
