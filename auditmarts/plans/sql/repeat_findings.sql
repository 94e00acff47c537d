-- uses: text_dates
WITH seen AS (
    SELECT DISTINCT id, auditing_id, guideline_id, planning_unit_id, day
    FROM issue JOIN text_dates ON text = found_date JOIN contains_pu USING (auditing_id)
)
SELECT later.id AS issue_id, guideline_id, later.day AS found_date, earlier.id AS previous_issue_id,
       (later.day - earlier.day)::INTEGER AS days_since
FROM seen later JOIN seen earlier USING (guideline_id, planning_unit_id)
WHERE earlier.auditing_id <> later.auditing_id AND earlier.day < later.day
QUALIFY row_number() OVER (PARTITION BY later.id ORDER BY earlier.day DESC, earlier.id DESC) = 1
