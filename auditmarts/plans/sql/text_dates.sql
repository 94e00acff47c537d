-- The day that each date text of the sources stands for; texts that aren't a real day are absent.
SELECT text, day
FROM (
    SELECT text, replace(left(text, 10), '/', '-') AS dashed, try_cast(dashed AS DATE) AS day
    FROM (
        SELECT start_date AS text FROM auditing
        UNION SELECT suggested_next_au FROM audit_universe
        UNION SELECT valid_date FROM guideline
        UNION SELECT found_date FROM issue
        UNION SELECT due_date FROM suggestion
        UNION SELECT closed_when FROM suggestion
    )
)
WHERE regexp_full_match(dashed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= DATE '0001-01-01'
