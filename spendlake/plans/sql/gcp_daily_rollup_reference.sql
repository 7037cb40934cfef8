SELECT CAST(usage_start AS DATE) AS start_date, CAST(usage_end AS DATE) AS end_date,
       service AS resource_group, CAST(sum(cost) AS DECIMAL(28,10)) AS amount,
       'gcloud' AS source_system, project AS tags, region
FROM {{gcp_latest_lines_reference}}
GROUP BY 1, 2, 3, 6, 7
