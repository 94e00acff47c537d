-- uses: email_names
SELECT id AS user_id, email AS login_name, user_name, user_name AS display_name,
       'REPORT_READER' AS default_role, 'REPORT_READER' AS granted_role, 'ALL' AS secondary_roles,
       'AUDIT_AUTO' AS comment,
       user_name IS NOT NULL
           AND (count(*) OVER (PARTITION BY user_name) > 1 OR user_name IN (SELECT name FROM account_listing))
           AS collision
FROM auditor p JOIN email_names USING (email)
WHERE active <> 0 AND NOT EXISTS (SELECT 1 FROM account_listing l WHERE lower(l.email) = lower(p.email))
