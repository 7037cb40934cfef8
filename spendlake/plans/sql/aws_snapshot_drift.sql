WITH t AS (
    SELECT g.response_id, any_value(g.source_system) AS account, any_value(g.fetched_at) AS fetched_at,
           CAST(sum(g.amount) AS DECIMAL(38,10)) AS total
    FROM {{aws_group_rows}} g GROUP BY g.response_id
), j AS (
    SELECT t.*, r.run_date, CAST(date_trunc('month', r.run_date) AS DATE) AS month
    FROM t JOIN (SELECT DISTINCT response_id, run_date FROM aws_cost_responses) r USING (response_id)
)
SELECT response_id, account, run_date, fetched_at, month, total,
       lag(total) OVER w AS previous_total,
       CAST(total - lag(total) OVER w AS DECIMAL(38,10)) AS change
FROM j WINDOW w AS (PARTITION BY account, month ORDER BY fetched_at, response_id)
