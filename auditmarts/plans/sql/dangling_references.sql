WITH uses(table_name, column_name, target, value) AS (
    SELECT 'contains_pu', 'auditing_id', 'audit', auditing_id::VARCHAR FROM contains_pu
    UNION ALL SELECT 'issue', 'auditing_id', 'audit', auditing_id::VARCHAR FROM issue
    UNION ALL SELECT 'wal_state_log', 'auditing_id', 'audit', auditing_id::VARCHAR FROM wal_state_log
    UNION ALL SELECT 'auditing', 'leading_auditor_id', 'person', leading_auditor_id::VARCHAR FROM auditing
    UNION ALL SELECT 'suggestion', 'responsible_id', 'person', responsible_id::VARCHAR FROM suggestion
    UNION ALL SELECT 'wal_state_log', 'auditor_id', 'person', auditor_id::VARCHAR FROM wal_state_log
    UNION ALL SELECT 'audit_universe', 'parent_id', 'unit', parent_id::VARCHAR FROM audit_universe
    UNION ALL SELECT 'contains_pu', 'planning_unit_id', 'unit', planning_unit_id::VARCHAR FROM contains_pu
    UNION ALL SELECT 'guideline', 'parent_id', 'guideline', parent_id::VARCHAR FROM guideline
    UNION ALL SELECT 'issue', 'guideline_id', 'guideline', guideline_id::VARCHAR FROM issue
    UNION ALL SELECT 'suggestion', 'issue_id', 'finding', issue_id::VARCHAR FROM suggestion
    UNION ALL SELECT 'auditing', 'procedure_codes', 'code', unnest(procedure_codes) FROM auditing
), known(target, value) AS (
    SELECT 'audit', id::VARCHAR FROM auditing
    UNION SELECT 'person', id::VARCHAR FROM auditor
    UNION SELECT 'unit', id::VARCHAR FROM audit_universe
    UNION SELECT 'guideline', id::VARCHAR FROM guideline
    UNION SELECT 'finding', id::VARCHAR FROM issue
    UNION SELECT 'code', code FROM guideline
), judged AS (
    SELECT uses.*,
           uses.value IS NOT NULL AND known.value IS NULL AND NOT (column_name = 'parent_id' AND uses.value = '0')
               AS dangling
    FROM uses LEFT JOIN known ON known.target = uses.target AND known.value = uses.value
), foreign_keys(table_name, column_name) AS (VALUES
    ('contains_pu', 'auditing_id'), ('issue', 'auditing_id'), ('wal_state_log', 'auditing_id'),
    ('auditing', 'leading_auditor_id'), ('suggestion', 'responsible_id'), ('wal_state_log', 'auditor_id'),
    ('audit_universe', 'parent_id'), ('contains_pu', 'planning_unit_id'), ('guideline', 'parent_id'),
    ('issue', 'guideline_id'), ('suggestion', 'issue_id'), ('auditing', 'procedure_codes')
)
SELECT table_name, column_name, count(target) AS row_count, count(target) - count(value) AS null_count,
       count(value) FILTER (dangling) AS dangling_count, count(DISTINCT value) FILTER (dangling) AS dangling_keys
FROM foreign_keys LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
