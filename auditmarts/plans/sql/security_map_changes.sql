WITH users AS (
    SELECT 'lost' AS side, * FROM auditor WHERE active <> 0
    UNION ALL SELECT 'gained', * FROM auditor_later WHERE active <> 0
), entities AS (
    SELECT 'lost' AS side, cc_sort_order FROM audit_universe WHERE active <> 0 AND cc_sort_order IS NOT NULL
    UNION SELECT 'gained', cc_sort_order FROM audit_universe_later WHERE active <> 0 AND cc_sort_order IS NOT NULL
), maps AS (
    SELECT side, id, cc_sort_order, email, corporate
    FROM (SELECT *, unnest(granted_paths) AS granted FROM users) JOIN entities USING (side)
    WHERE cc_sort_order = granted OR starts_with(cc_sort_order, granted || '.')
    UNION SELECT side, id, cc_sort_order, email, corporate FROM users JOIN entities USING (side) WHERE corporate <> 0
)
SELECT id AS user_id, cc_sort_order, side AS change_type,
       CASE WHEN NOT EXISTS (FROM users u WHERE u.id = m.id AND u.side <> m.side) THEN 'user'
            WHEN NOT EXISTS (FROM entities e WHERE e.cc_sort_order = m.cc_sort_order AND e.side <> m.side) THEN 'entity'
            WHEN corporate <> 0 THEN 'corporate' ELSE 'grant' END AS cause,
       email
FROM (FROM maps QUALIFY count(*) OVER (PARTITION BY id, cc_sort_order) = 1) m
