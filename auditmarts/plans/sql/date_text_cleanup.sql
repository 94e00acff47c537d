WITH cells(table_name, column_name, raw_value) AS (
    SELECT 'auditing', 'start_date', start_date FROM auditing
    UNION ALL SELECT 'audit_universe', 'suggested_next_au', suggested_next_au FROM audit_universe
    UNION ALL SELECT 'guideline', 'valid_date', valid_date FROM guideline
    UNION ALL SELECT 'issue', 'found_date', found_date FROM issue
    UNION ALL SELECT 'suggestion', 'due_date', due_date FROM suggestion
    UNION ALL SELECT 'suggestion', 'closed_when', closed_when FROM suggestion
)
SELECT table_name, column_name, raw_value, replace(left(replace(raw_value, '/', '-'), 10), '--', '') AS cleaned,
       CASE WHEN regexp_full_match(cleaned, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cleaned >= '0001'
            THEN try_cast(cleaned AS DATE) END AS parsed,
       row_count
FROM (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL)
