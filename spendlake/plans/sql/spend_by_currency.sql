WITH a AS (
    SELECT source_system, start_date, unit AS currency, amount
    FROM (SELECT *, row_number() OVER (
              PARTITION BY source_system, start_date, resource_group, coalesce(region, 'region')
              ORDER BY fetched_at DESC, response_id DESC, amount DESC NULLS LAST) AS rn
          FROM {{aws_group_rows}}) WHERE rn = 1
), g AS (
    SELECT 'gcloud' AS source_system, CAST(l.usage_start AS DATE) AS start_date, u.currency,
           l.cost AS amount
    FROM {{gcp_latest_lines_lossless}} l JOIN {{gcp_usage_lines}} u USING (file_path, line_no)
)
SELECT source_system, CAST(date_trunc('month', start_date) AS DATE) AS month, currency,
       CAST(sum(amount) AS DECIMAL(38,10)) AS amount, count(*) AS rows
FROM (SELECT * FROM a UNION ALL SELECT * FROM g) GROUP BY ALL
