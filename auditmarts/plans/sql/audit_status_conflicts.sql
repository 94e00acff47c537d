-- uses: status_timing_fact
SELECT a.id AS auditing_id, a_number, a.status AS audit_status, f.status AS logged_status, f.start_date AS since,
       CASE f.status WHEN 'Closed' THEN 'closed' WHEN 'Cancelled' THEN 'cancelled' ELSE 'open' END AS implied_status
FROM auditing a JOIN status_timing_fact f ON f.auditing_id = a.id AND f.is_open
WHERE a.status IS DISTINCT FROM implied_status
