SELECT CAST(usage_start AS DATE) AS start_date, max(CAST(usage_end AS DATE)) AS end_date,
       service AS resource_group, CAST(sum(cost) AS DECIMAL(28,10)) AS amount,
       'gcloud' AS source_system, min(project) AS tags, coalesce(region, 'region') AS region
FROM {{gcp_latest_lines_lossless}}
WHERE service IS NOT NULL AND length(service) <= 40
  AND (region IS NULL OR length(region) <= 20) AND (project IS NULL OR length(project) <= 20)
GROUP BY CAST(usage_start AS DATE), service, coalesce(region, 'region')
