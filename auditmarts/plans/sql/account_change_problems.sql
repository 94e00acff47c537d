-- uses: accounts_to_drop, accounts_to_create
SELECT 'drop' AS action, if(user_name IS NULL, 'no_name', 'renamed') AS problem,
       account_name, NULL::BIGINT AS user_id, email, user_name
FROM accounts_to_drop WHERE user_name IS DISTINCT FROM account_name
UNION ALL
SELECT 'create', if(user_name IS NULL, 'no_name', 'collision'), NULL, user_id, login_name, user_name
FROM accounts_to_create WHERE user_name IS NULL OR collision
