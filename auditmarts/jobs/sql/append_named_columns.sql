SELECT 'finding' AS kind, id, auditing_id, NULL::BIGINT AS issue_id, finding_title AS description FROM issue
UNION ALL
SELECT 'action', id, NULL, issue_id, action_description FROM suggestion
