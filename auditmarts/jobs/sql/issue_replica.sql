-- uses: text_dates
SELECT id, coalesce(auditing_id, 0) AS auditing_id, coalesce(guideline_id, 0) AS guideline_id, severity,
       regexp_replace(finding_title, '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}]', '', 'g') AS finding_title,
       coalesce(closed, 0) <> 0 AS closed, coalesce(exposure, 0) AS exposure, likelihood, day AS found_date,
       '' AS attachment, metatime::DATE::TIMESTAMP AS metatime, '' AS legacy_ref, 0::BIGINT AS legacy_rank
FROM issue LEFT JOIN text_dates ON text = found_date
