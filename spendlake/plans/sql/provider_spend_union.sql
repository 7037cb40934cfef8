SELECT start_date, end_date, resource_group, amount, source_system, CAST(NULL AS VARCHAR) AS tags,
       region, fetched_at AS snapshot_ts
FROM {{aws_group_rows}}
UNION ALL
SELECT start_date, end_date, resource_group, amount, source_system, tags, region,
       TIMESTAMPTZ '2024-04-02 02:00:00+00'
FROM {{gcp_daily_rollup_reference}}
