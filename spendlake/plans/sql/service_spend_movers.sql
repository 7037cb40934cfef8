WITH last AS (SELECT max(start_date) AS d FROM spend_current),
periods AS (
    SELECT source_system, resource_group,
           coalesce(sum(amount) FILTER (start_date BETWEEN d - 30 AND d), 0) AS current_amount,
           coalesce(sum(amount) FILTER (start_date BETWEEN d - 61 AND d - 31), 0) AS previous_amount
    FROM spend_current, last
    WHERE start_date BETWEEN d - 61 AND d
    GROUP BY ALL
)
SELECT *, current_amount - previous_amount AS change,
       CAST(rank() OVER (PARTITION BY source_system
                         ORDER BY abs(current_amount - previous_amount) DESC) AS INTEGER) AS rank
FROM periods
