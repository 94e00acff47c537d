WITH typed AS (
    SELECT name,
           try_cast(regexp_extract(COLUMNS(['mins_to_unlock', 'days_to_expiry', 'mins_to_bypass_mfa']),
                                   '^-?[0-9]{1,9}$') AS INTEGER),
           try_cast(regexp_extract(lower(COLUMNS(['disabled', 'must_change_password', 'account_lock',
                                                  'ext_authn_enabled', 'has_password', 'has_rsa_public_key'])),
                                   '^(true|false)$') AS BOOLEAN)
    FROM account_listing
)
SELECT name, created_on, login_name, display_name, first_name, last_name, email, t.mins_to_unlock,
       t.days_to_expiry, comment, t.disabled, t.must_change_password, t.account_lock, default_warehouse,
       default_namespace, default_role, default_secondary_roles, t.ext_authn_enabled, ext_authn_uid,
       t.mins_to_bypass_mfa, owner, last_success_login, expires_at_time, locked_until_time, t.has_password,
       t.has_rsa_public_key
FROM account_listing JOIN typed t USING (name)
