-- uses: accounts_to_drop, accounts_to_create
SELECT 'drop' AS action, count(*) AS changes, count(*) - count(user_name) AS unnamed,
       count(DISTINCT user_name) AS distinct_names,
       (SELECT count(*) FROM account_listing WHERE comment = 'AUDIT_AUTO' AND email IS NULL) AS skipped
FROM accounts_to_drop
UNION ALL
SELECT 'create', count(*), count(*) - count(user_name), count(DISTINCT user_name),
       (SELECT count(*) FROM auditor WHERE active <> 0 AND email IS NULL)
FROM accounts_to_create
