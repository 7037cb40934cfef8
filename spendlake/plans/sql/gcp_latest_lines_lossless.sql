SELECT file_path, line_no, landed_at, usage_start, usage_end, service, project, region, sku, cost
FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY usage_start, service, project, sku, region) AS newest
    FROM {{gcp_usage_lines}}
)
WHERE landed_at = newest
