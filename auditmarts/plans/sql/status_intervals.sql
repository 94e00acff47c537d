-- Each audit's distinct changes in order, each with the date and status of the next.
SELECT auditing_id, a.a_number, a.audit_type, row_number() OVER history AS step_no, to_status AS status,
       change_date AS start_date, lead(change_date) OVER history AS next_date,
       lead(to_status) OVER history AS next_status, (next_date - change_date)::INTEGER AS days
FROM (
    SELECT DISTINCT auditing_id, change_date, metatime, to_status
    FROM wal_state_log WHERE auditing_id IS NOT NULL AND change_date IS NOT NULL
)
LEFT JOIN auditing a ON a.id = auditing_id
WINDOW history AS (PARTITION BY auditing_id ORDER BY change_date, metatime NULLS FIRST, to_status NULLS FIRST)
