-- The account name for each email of a person or an account. DuckDB alone would upper-case ß to ẞ.
WITH kept AS (
    SELECT email, regexp_replace(regexp_extract(email, '(?s)^(.*)@', 1), '[^\pL\pN_]', '', 'g') AS letters
    FROM (SELECT email FROM auditor UNION SELECT email FROM account_listing)
)
SELECT email, nullif(upper(replace(letters, 'ß', 'SS')), '') AS user_name FROM kept
