-- uses: entity_tree
WITH covered AS (
    SELECT DISTINCT unnest(ancestor_ids) AS id, a.id AS auditing_id
    FROM entity_tree t JOIN contains_pu l ON l.planning_unit_id = t.id JOIN auditing a ON a.id = l.auditing_id
)
SELECT u.id, u.entity_name, count(DISTINCT c.auditing_id) AS audits, count(i.id) AS findings,
       count(i.id) FILTER (coalesce(i.closed, 0) = 0) AS open_findings
FROM audit_universe u
JOIN entity_tree t ON t.id = u.id AND t.resolved
LEFT JOIN covered c ON c.id = u.id
LEFT JOIN issue i ON i.auditing_id = c.auditing_id
GROUP BY ALL
