SELECT CAST(usage_start AS DATE) AS start_date, max(CAST(usage_end AS DATE)) AS end_date,
       service AS resource_group, CAST(sum(cost) AS DECIMAL(28,10)) AS amount,
       'gcloud' AS source_system, min(project) AS tags, region
FROM {{gcp_latest_lines_lossless}}
GROUP BY CAST(usage_start AS DATE), service, region
