-- uses: text_dates, path_divisions
WITH history AS (
    SELECT planning_unit_id AS id, count(DISTINCT a.id) AS audits, max(day) AS last_start
    FROM contains_pu l JOIN auditing a ON a.id = l.auditing_id JOIN text_dates ON text = a.start_date
    WHERE day <= DATE '2024-06-30' AND a.status IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
)
SELECT id, coalesce(division, 'no_division') AS division, coalesce(audits, 0) AS audits, last_start, day AS next_due,
       coalesce(day < DATE '2024-06-30' AND (last_start IS NULL OR last_start < day), false) AS overdue
FROM audit_universe
LEFT JOIN history USING (id)
LEFT JOIN path_divisions USING (cc_sort_order)
LEFT JOIN text_dates ON text = suggested_next_au
WHERE active <> 0
