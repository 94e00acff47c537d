-- uses: action_due_dates
SELECT s.responsible_id, count(*) AS open_actions, count(*) FILTER (days_overdue > 0) AS overdue_actions,
       min(d.due_date) AS first_due, coalesce(firstname || ' ' || lastname, firstname, lastname) AS owner,
       CASE WHEN p.id IS NULL THEN 'unknown' WHEN p.active <> 0 THEN 'active' ELSE 'inactive' END AS owner_state
FROM action_due_dates d JOIN suggestion s ON s.id = d.suggestion_id LEFT JOIN auditor p ON p.id = s.responsible_id
GROUP BY ALL
