WITH stays AS (
    SELECT to_status AS status, change_date AS since,
           lead(change_date, 1, DATE '9999-12-31')
               OVER (PARTITION BY auditing_id ORDER BY change_date, metatime NULLS FIRST, id) AS until
    FROM wal_state_log WHERE auditing_id IS NOT NULL AND change_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS census_date
)
SELECT census_date, status, count(*) AS audits
FROM calendar JOIN stays ON census_date >= since AND census_date < until
GROUP BY ALL
