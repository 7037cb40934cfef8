SELECT account, run_date, min(response_id) AS first_response_id,
       list_sort(list_distinct(list(response_id))) AS ids, count(*) AS rows,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM aws_cost_responses GROUP BY account, run_date, body HAVING count(*) > 1
