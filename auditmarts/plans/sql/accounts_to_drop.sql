-- uses: email_names
SELECT name AS account_name, email, user_name
FROM account_listing l JOIN email_names USING (email)
WHERE comment = 'AUDIT_AUTO'
  AND NOT EXISTS (SELECT 1 FROM auditor p WHERE p.active <> 0 AND lower(p.email) = lower(l.email))
