WITH u AS (
    SELECT l.service, l.landed_at,
           TRY_CAST(CASE WHEN json_valid(g.line) THEN json_extract_string(g.line, '$.usage_end_time') END AS TIMESTAMPTZ) AS end_at
    FROM {{gcp_usage_lines}} l
    JOIN (SELECT file_path, line_no, any_value(line) AS line FROM gcp_export_lines GROUP BY ALL) g
      USING (file_path, line_no)
    WHERE l.service IS NOT NULL AND l.usage_end IS NOT NULL
), lags AS (
    SELECT service, CAST(floor(epoch_us(landed_at - end_at) / 1000000.0) AS BIGINT) AS lag
    FROM u WHERE end_at IS NOT NULL
), c AS (
    SELECT service, lag, sum(count(*)) OVER (PARTITION BY service ORDER BY lag) AS cum,
           sum(count(*)) OVER (PARTITION BY service) AS n
    FROM lags GROUP BY service, lag
)
SELECT service, CAST(max(n) AS BIGINT) AS lines,
       min(lag) FILTER (WHERE cum * 100 >= 50 * n) AS p50,
       min(lag) FILTER (WHERE cum * 100 >= 90 * n) AS p90,
       min(lag) FILTER (WHERE cum * 100 >= 99 * n) AS p99,
       max(lag) AS max_lag
FROM c GROUP BY service
