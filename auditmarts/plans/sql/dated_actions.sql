-- uses: text_dates
SELECT s.id AS suggestion_id, issue_id, responsible_id, metatime, due.day AS due_date, done.day AS closed_date
FROM suggestion s
LEFT JOIN text_dates due ON due.text = s.due_date
LEFT JOIN text_dates done ON done.text = s.closed_when
