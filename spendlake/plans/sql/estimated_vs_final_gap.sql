WITH t AS (
    SELECT source_system AS account, start_date, estimated, response_id, fetched_at,
           CAST(sum(amount) AS DECIMAL(38,10)) AS total
    FROM {{aws_group_rows}} WHERE estimated IS NOT NULL GROUP BY ALL
), l AS (
    SELECT account, start_date, estimated, arg_max(total, (fetched_at, response_id)) AS total
    FROM t GROUP BY ALL
)
SELECT e.account, e.start_date, e.total AS estimated_total, f.total AS final_total,
       CAST(f.total - e.total AS DECIMAL(38,10)) AS gap
FROM l e JOIN l f ON e.account = f.account AND e.start_date = f.start_date
WHERE e.estimated AND NOT f.estimated
