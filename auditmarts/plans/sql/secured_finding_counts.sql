-- uses: security_tree_map
WITH seen AS (
    SELECT DISTINCT user_id, a.id AS auditing_id
    FROM security_tree_map
    JOIN audit_universe u USING (cc_sort_order)
    JOIN contains_pu l ON l.planning_unit_id = u.id
    JOIN auditing a ON a.id = l.auditing_id
)
SELECT p.id AS user_id, count(DISTINCT seen.auditing_id) AS audits, count(i.id) AS findings,
       count(i.id) FILTER (coalesce(i.closed, 0) = 0) AS open_findings
FROM auditor p
LEFT JOIN seen ON seen.user_id = p.id
LEFT JOIN issue i ON i.auditing_id = seen.auditing_id
WHERE p.active <> 0
GROUP BY ALL
