WITH d AS (SELECT source_system, region, start_date AS time, CAST(sum(amount) AS DOUBLE) AS value
           FROM spend_current GROUP BY ALL)
SELECT source_system, region, list({'time': time, 'value': value} ORDER BY time) AS points,
       CAST(count(*) AS INTEGER) AS days
FROM d GROUP BY source_system, region
