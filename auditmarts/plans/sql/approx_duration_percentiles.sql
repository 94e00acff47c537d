-- uses: status_intervals
SELECT audit_type, status, intervals,
       ascending[(intervals * 50 + 99) // 100] AS p50_days,
       ascending[(intervals * 90 + 99) // 100] AS p90_days,
       ascending[(intervals * 99 + 99) // 100] AS p99_days
FROM (
    SELECT audit_type, status, count(*) AS intervals, list(days ORDER BY days) AS ascending
    FROM status_intervals WHERE next_date IS NOT NULL GROUP BY ALL
)
