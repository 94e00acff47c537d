-- The latest start and the verdict of every task that ran or is watched.
WITH expected(name) AS (VALUES
    ('PBIREP_AUDIT_STATUS_TIMING_CORE_FACT_TABLE_DELETE'),
    ('PBIREP_AUDIT_STATUS_TIMING_CORE_FACT_TABLE_INSERT'),
    ('PBIREP_AUDIT_STATUS_TIMING_CORE_FACT_TABLE_TRANSFORM'),
    ('PBIREP_AUDIT_STATUS_TIMING_STATUS_AGGREGATION_TABLE_DELETE'),
    ('PBIREP_AUDIT_STATUS_TIMING_STATUS_AGGREGATION_TABLE_INSERT'),
    ('PBIREP_AUDIT_STATUS_TIMING_STATUS_MOVING_AVERAGE_TABLE_DELETE'),
    ('PBIREP_AUDIT_STATUS_TIMING_STATUS_MOVING_AVERAGE_TABLE_INSERT'),
    ('PBIREP_FINDING_BY_AUDIT_MANUAL_CATEGORY_TASK_DELETE'),
    ('PBIREP_FINDING_BY_AUDIT_MANUAL_CATEGORY_TASK_INSERT'),
    ('SECURITY_TBL_MAP_AUD_TREE_DELETE'),
    ('SECURITY_TBL_MAP_AUD_TREE_INSERT'),
    ('SECURITY_TBL_MAP_AUD_TREE_INSERT_CORP_CONTR')
)
SELECT name, name IN (SELECT name FROM expected) AS watched, latest_start,
       timezone('Europe/Berlin', latest_start)::DATE AS latest_day,
       coalesce(latest_day = DATE '2024-06-30', false) AS fresh
FROM expected
FULL JOIN (SELECT name, max(query_start_time) AS latest_start FROM task_history GROUP BY name) USING (name)
