SELECT 'gcloud' AS source_system, CAST(usage_start AS DATE) AS start_date,
       CAST(CAST(usage_start AS DATE) + 1 AS DATE) AS end_date, service AS resource_group, region,
       CAST(sum(cost) AS DECIMAL(28,10)) AS amount
FROM {{gcp_latest_lines_lossless}}
WHERE CAST(usage_start AS DATE) >= DATE '2024-03-01' AND CAST(usage_start AS DATE) < DATE '2024-03-20'
GROUP BY CAST(usage_start AS DATE), service, region
