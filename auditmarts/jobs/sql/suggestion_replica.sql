-- uses: text_dates
SELECT id, coalesce(issue_id, 0) AS issue_id, coalesce(responsible_id, 0) AS responsible_id,
       regexp_replace(action_description, '[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}]', '', 'g')
           AS action_description,
       coalesce(priority, 0)::BIGINT AS priority,
       CASE WHEN accepted IS NULL OR regexp_full_match(accepted, ' *[+-]?0+ *') THEN false
            WHEN regexp_full_match(accepted, ' *[+-]?[0-9]+ *') THEN true END AS accepted,
       coalesce(budget, 0) AS budget, day AS due_date,
       replace(left(replace(closed_when, '/', '-'), 10), '--', '') AS closed_when,
       metatime::DATE::TIMESTAMP AS metatime, false AS archived
FROM suggestion LEFT JOIN text_dates ON text = due_date
