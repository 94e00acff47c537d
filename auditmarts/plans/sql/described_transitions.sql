-- Every log row with each path and entity of its audit.
-- uses: auditing_to_division, entity_master_list
WITH people AS (SELECT id, coalesce(firstname || ' ' || lastname, firstname, lastname) AS name FROM auditor)
SELECT l.id AS log_id, m.city, m.postal_code, m.country, m.country_code, b.cc_sort_order,
       a.a_number AS audit_number, a.title AS audit_title, a.status AS audit_status,
       w.step * 10 AS ws_sort_order, w.step AS ws_status_rank, leader.name AS lead_auditor, editor.name AS auditor,
       l.metatime, l.from_status, l.to_status, l.change_date
FROM wal_state_log l
LEFT JOIN auditing a ON a.id = l.auditing_id
LEFT JOIN auditing_to_division b ON b.auditing_id = a.id
LEFT JOIN entity_master_list m ON m.cc_sort_order = b.cc_sort_order
LEFT JOIN people leader ON leader.id = a.leading_auditor_id
LEFT JOIN people editor ON editor.id = l.auditor_id
LEFT JOIN (VALUES
    ('Planned', 1), ('Announced', 2), ('Fieldwork', 3), ('Draft', 4),
    ('Review', 5), ('Final', 6), ('Followup', 7), ('Closed', 8)
) w(status, step) ON w.status = l.to_status
