WITH objects AS (
    SELECT file_path, record_no, unnest(json_extract(if(json_valid(content), content, '[]'), '$[*]')) AS contact
    FROM staged_records WHERE regexp_full_match(file_path, 'extract/[^/]+/auditee\.json.*', 's')
)
SELECT split_part(file_path, '/', 2) AS snapshot, try_cast(contact ->> 'id' AS BIGINT) AS id,
       contact ->> 'full_name' AS full_name, try_cast(contact ->> 'active' AS BOOLEAN) AS active,
       replace(left(replace(contact ->> 'valid_date', '/', '-'), 10), '--', '') AS valid_date,
       regexp_replace(contact ->> 'change_comment', '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}]', '', 'g')
           AS change_comment
FROM objects
QUALIFY bool_and(
    json_type(contact) = 'OBJECT'
    AND coalesce(json_type(contact, '$.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(contact, '$.active'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND list_has_all(['NULL', 'VARCHAR'], json_type(contact, ['$.full_name', '$.valid_date', '$.change_comment']))
) OVER (PARTITION BY file_path, record_no)
