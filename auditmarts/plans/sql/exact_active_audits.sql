-- The true numbers that approx_active_audits estimates.
-- uses: auditing_to_division
SELECT division, date_trunc('month', change_date)::DATE AS month_start,
       count(DISTINCT auditing_id) AS audits, count(DISTINCT auditor_id) AS people
FROM wal_state_log JOIN auditing_to_division USING (auditing_id)
WHERE change_date IS NOT NULL
GROUP BY CUBE (division, month_start) HAVING count(*) > 0
