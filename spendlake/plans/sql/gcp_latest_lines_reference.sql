SELECT file_path, line_no, landed_at, usage_start, usage_end, service, project, region, sku, cost
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY usage_start, service, project
        ORDER BY landed_at DESC NULLS LAST, sku ASC NULLS LAST, region ASC NULLS LAST,
                 cost DESC NULLS LAST, usage_end ASC NULLS LAST, file_path ASC NULLS LAST,
                 line_no ASC NULLS LAST) AS rn
    FROM {{gcp_usage_lines}}
)
WHERE rn = 1
