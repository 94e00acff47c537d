-- uses: email_names
SELECT id AS user_id, email, user_name,
       user_name IS NOT NULL AND count(DISTINCT lower(email)) OVER (PARTITION BY user_name) > 1 AS collision
FROM auditor JOIN email_names USING (email)
