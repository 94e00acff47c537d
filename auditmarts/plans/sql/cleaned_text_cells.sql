-- Every non-null text value of the sources outside the date-text columns, after cleaning.
WITH cells AS (
    SELECT 'auditing' AS table_name, id, name, value
    FROM (UNPIVOT auditing ON a_number, title, status, audit_type)
    UNION ALL SELECT 'auditor', id, name, value FROM (UNPIVOT auditor ON firstname, lastname, email)
    UNION ALL SELECT 'audit_universe', id, name, value FROM (
        UNPIVOT audit_universe
        ON cc_sort_order, entity_name, au_type, city, postal_code, country, country_code, last_review)
    UNION ALL SELECT 'guideline', id, name, value FROM (UNPIVOT guideline ON title, code, instructions)
    UNION ALL SELECT 'issue', id, name, value FROM (UNPIVOT issue ON severity, finding_title, internal_note)
    UNION ALL SELECT 'suggestion', id, name, value FROM (UNPIVOT suggestion ON action_description, accepted)
    UNION ALL SELECT 'wal_state_log', id, name, value
    FROM (UNPIVOT wal_state_log ON from_status, to_status, change_comment)
)
SELECT table_name, name AS column_name, id,
       if(name IN ('finding_title', 'action_description', 'change_comment'),
          regexp_replace(value, '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}]', '', 'g'), value) AS value
FROM cells
