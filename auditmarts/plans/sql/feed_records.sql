-- Every record of the feed with its typed fields, and the reason for refusing it if there is one.
WITH split AS (
    SELECT *,
           regexp_full_match(content || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS well_quoted,
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') WHEN f NOT IN ('', '\N') THEN f END
            FOR f IN fields] AS texts
    FROM staged_records WHERE starts_with(file_path, 'feed.csv')
)
SELECT file_path, record_no, landed_at, content, texts[1] AS unit_path,
       CASE WHEN regexp_full_match(texts[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND texts[2] >= '0001'
            THEN try_cast(texts[2] AS DATE) END AS period,
       texts[3] AS measure,
       CASE WHEN regexp_full_match(texts[4], '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN try_cast(texts[4] AS DECIMAL(14, 2)) END AS amount,
       texts[5] AS remark,
       CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(fields) <> 5 THEN 'field_count'
            WHEN texts[2] <> '' AND period IS NULL THEN 'period'
            WHEN texts[4] <> '' AND amount IS NULL THEN 'amount' END AS reason
FROM split
