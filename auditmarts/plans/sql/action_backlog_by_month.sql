-- uses: dated_actions
WITH calendar AS (
    SELECT last_day(unnest(generate_series(DATE '2021-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))) AS month_end
)
SELECT month_end, severity, count(*) AS open_actions, count(*) FILTER (due_date < month_end) AS overdue_actions
FROM dated_actions s
JOIN calendar ON s.metatime::DATE <= month_end AND (closed_date IS NULL OR closed_date > month_end)
LEFT JOIN issue i ON i.id = s.issue_id
GROUP BY ALL
