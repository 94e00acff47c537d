-- uses: status_transition_matrix, status_intervals
WITH RECURSIVE onward AS (
    SELECT * FROM status_transition_matrix WHERE status IS NULL OR status NOT IN ('Closed', 'Cancelled')
), outlook(step, audit_type, status, days) AS (
    -- The row for 'Closed' in each step is always 0 and counts the steps.
    SELECT 0, NULL::VARCHAR, 'Closed', 0::DOUBLE
    UNION ALL (
        SELECT clock.step + 1, m.audit_type, m.status, sum(m.share * (m.mean_days + coalesce(later.days, 0)))
        FROM onward m
        JOIN outlook clock ON clock.status = 'Closed' AND clock.step < 100
        LEFT JOIN outlook later
            ON later.audit_type IS NOT DISTINCT FROM m.audit_type AND later.status IS NOT DISTINCT FROM m.next_status
        GROUP BY 1, 2, 3
        UNION ALL
        SELECT step + 1, audit_type, status, days FROM outlook WHERE status = 'Closed' AND step < 100
    )
)
SELECT auditing_id, i.audit_type, i.status, start_date AS since, coalesce(o.days, 0) AS expected_days
FROM status_intervals i
LEFT JOIN (SELECT * FROM outlook WHERE step = 100) o
    ON o.audit_type IS NOT DISTINCT FROM i.audit_type AND o.status IS NOT DISTINCT FROM i.status
WHERE next_date IS NULL AND (i.status IS NULL OR i.status NOT IN ('Closed', 'Cancelled'))
