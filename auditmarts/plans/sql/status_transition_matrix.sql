-- uses: status_intervals
SELECT *, moves / sum(moves) OVER (PARTITION BY audit_type, status) AS share
FROM (
    SELECT audit_type, status, next_status,
           count(*) AS moves, count(DISTINCT auditing_id) AS audits, avg(days) AS mean_days
    FROM status_intervals WHERE next_date IS NOT NULL GROUP BY ALL
)
