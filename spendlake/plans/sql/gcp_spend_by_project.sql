SELECT l.project, CAST(date_trunc('month', l.usage_start) AS DATE) AS month, u.currency,
       CAST(sum(l.cost) AS DECIMAL(38,10)) AS amount, count(*) AS lines,
       count(DISTINCT l.sku) AS skus
FROM {{gcp_latest_lines_lossless}} l
JOIN {{gcp_usage_lines}} u USING (file_path, line_no)
GROUP BY ALL
