-- Every row of the replicas as a JSON object, under the warehouse's usual catalog.
-- uses: text_dates, issue_replica, suggestion_replica, state_log_replica
SELECT 'auditing' AS table_name, to_json(r) AS cells FROM (
    SELECT a.* REPLACE (
        coalesce(leading_auditor_id, 0) AS leading_auditor_id, day AS start_date,
        coalesce(planned_days, 0) AS planned_days, coalesce(trunc(confidential), 0) <> 0 AS confidential),
        NULL::DATE AS report_date
    FROM auditing a LEFT JOIN text_dates ON text = start_date) r
UNION ALL SELECT 'auditor', to_json(r) FROM (
    SELECT * REPLACE (coalesce(active, 0) <> 0 AS active, coalesce(corporate, 0) <> 0 AS corporate) FROM auditor) r
UNION ALL SELECT 'audit_universe', to_json(r) FROM (
    SELECT * REPLACE (
        coalesce(parent_id, 0) AS parent_id, coalesce(active, 0) <> 0 AS active,
        replace(left(replace(suggested_next_au, '/', '-'), 10), '--', '') AS suggested_next_au)
    FROM audit_universe) r
UNION ALL SELECT 'contains_pu', to_json(r) FROM (
    SELECT coalesce(auditing_id, 0) AS auditing_id, coalesce(planning_unit_id, 0) AS planning_unit_id
    FROM contains_pu) r
UNION ALL SELECT 'guideline', to_json(r) FROM (
    SELECT g.* REPLACE (coalesce(parent_id, 0) AS parent_id, coalesce(ordinal, 0) AS ordinal, day AS valid_date)
    FROM guideline g LEFT JOIN text_dates ON text = valid_date) r
UNION ALL SELECT 'issue', to_json(r) FROM issue_replica r
UNION ALL SELECT 'suggestion', to_json(r) FROM suggestion_replica r
UNION ALL SELECT 'wal_state_log', to_json(r) FROM state_log_replica r
