SELECT file_path,
       CASE WHEN regexp_full_match(file_path, 'feed\.csv.*', 's') THEN 'feed'
            WHEN regexp_full_match(file_path, 'extract/[^/]+/auditee\.json.*', 's') THEN 'auditee'
            WHEN regexp_full_match(file_path, 'extract/[^/]+/auditee_group\.json.*', 's') THEN 'auditee_group'
       END AS load_name,
       count(*) AS records, sum(strlen(content))::BIGINT AS content_bytes
FROM staged_records GROUP BY file_path
