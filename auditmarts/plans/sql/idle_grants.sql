WITH grants AS (
    SELECT DISTINCT id AS user_id, email, corporate, unnest(granted_paths) AS granted_path
    FROM auditor WHERE active <> 0
), judged AS (
    SELECT user_id, email, granted_path,
           CASE WHEN NOT EXISTS (
                    SELECT 1 FROM audit_universe
                    WHERE active <> 0 AND starts_with(cc_sort_order || '.', g.granted_path || '.')) THEN 'no_entity'
                WHEN corporate <> 0 THEN 'corporate'
                WHEN EXISTS (
                    SELECT 1 FROM grants wider
                    WHERE wider.user_id = g.user_id AND starts_with(g.granted_path, wider.granted_path || '.'))
                    THEN 'covered' END AS reason
    FROM grants g WHERE granted_path IS NOT NULL
)
SELECT * FROM judged WHERE reason IS NOT NULL
