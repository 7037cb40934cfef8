WITH u AS (
    SELECT CAST(usage_start AS DATE) AS usage_day, cost,
           strptime(regexp_extract(file_path, 'folder1/([0-9]{8})', 1), '%Y%m%d')::DATE AS export_date
    FROM {{gcp_usage_lines}} WHERE usage_start IS NOT NULL
)
SELECT usage_day, count(*) AS lines,
       count(*) FILTER (WHERE export_date - usage_day >= 2) AS late_lines,
       CAST(max(export_date - usage_day) AS INTEGER) AS max_lag_days,
       CAST(coalesce(sum(cost) FILTER (WHERE export_date - usage_day >= 2), 0) AS DECIMAL(38,10))
         AS late_cost
FROM u GROUP BY usage_day
