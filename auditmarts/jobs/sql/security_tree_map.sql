WITH entities AS (SELECT DISTINCT cc_sort_order FROM audit_universe WHERE active <> 0 AND cc_sort_order IS NOT NULL)
SELECT id AS user_id, cc_sort_order, email
FROM (SELECT id, email, unnest(granted_paths) AS granted FROM auditor WHERE active <> 0)
JOIN entities ON cc_sort_order = granted OR starts_with(cc_sort_order, granted || '.')
UNION
SELECT id, cc_sort_order, email FROM auditor JOIN entities ON active <> 0 AND corporate <> 0
