-- uses: manual_adjustment
SELECT * REPLACE (
    coalesce(auditing_id, 0) AS auditing_id, coalesce(auditor_id, 0) AS auditor_id,
    metatime::DATE::TIMESTAMP AS metatime,
    regexp_replace(change_comment, '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}]', '', 'g') AS change_comment)
FROM manual_adjustment
