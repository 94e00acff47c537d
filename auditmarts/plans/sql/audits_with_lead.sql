SELECT a.id AS auditing_id, a_number, title, leading_auditor_id, firstname, lastname
FROM auditing a LEFT JOIN auditor p ON p.id = a.leading_auditor_id
