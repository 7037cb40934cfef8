WITH r AS (SELECT start_date, sum(amount) AS a, count(*) AS n
           FROM {{gcp_full_rebuild_reference_grain}} GROUP BY start_date),
l AS (SELECT start_date, sum(amount) AS a, count(*) AS n
      FROM {{gcp_full_rebuild_lossless}} GROUP BY start_date)
SELECT coalesce(r.start_date, l.start_date) AS start_date,
       CAST(coalesce(r.a, 0) AS DECIMAL(38,10)) AS reference_amount,
       CAST(coalesce(l.a, 0) AS DECIMAL(38,10)) AS lossless_amount,
       CAST(coalesce(l.a, 0) - coalesce(r.a, 0) AS DECIMAL(38,10)) AS gap,
       coalesce(r.n, 0) AS reference_rows, coalesce(l.n, 0) AS lossless_rows
FROM r FULL OUTER JOIN l ON r.start_date = l.start_date
