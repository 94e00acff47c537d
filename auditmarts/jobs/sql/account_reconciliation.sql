-- uses: accounts_to_drop, accounts_to_create
WITH created AS (
    SELECT user_name AS name, arg_max(login_name, user_id) AS email
    FROM accounts_to_create WHERE user_name IS NOT NULL GROUP BY ALL
)
SELECT name, if(name IN (SELECT name FROM account_listing), 'replaced', 'created') AS outcome,
       email AS login_name, name AS display_name, email, 'REPORT_READER' AS default_role, 'AUDIT_AUTO' AS comment
FROM created
UNION ALL
SELECT name, if(name IN (SELECT user_name FROM accounts_to_drop), 'dropped', 'kept'),
       login_name, display_name, email, default_role, comment
FROM account_listing WHERE name NOT IN (SELECT name FROM created)
