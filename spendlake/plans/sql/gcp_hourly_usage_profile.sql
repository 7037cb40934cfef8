SELECT service, CAST(hour(usage_start) AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(cost) AS DECIMAL(38,10)) AS amount,
       CAST(sum(cost) AS DOUBLE) / count(*) AS avg_cost
FROM {{gcp_latest_lines_lossless}} WHERE usage_start IS NOT NULL
GROUP BY service, hour(usage_start)
