-- uses: auditing_to_division, text_dates
WITH placed AS (
    SELECT id, exposure, division, severity, year(day)::INTEGER AS found_year, unnest(range(8))::INTEGER AS rolled_up
    FROM issue JOIN auditing_to_division USING (auditing_id) LEFT JOIN text_dates ON text = found_date
)
SELECT rolled_up, division, severity, found_year, count(*) AS findings, sum(exposure)::DECIMAL(24, 2) AS exposure
FROM (
    SELECT DISTINCT id, exposure, rolled_up,
           CASE WHEN rolled_up & 4 = 0 THEN division END AS division,
           CASE WHEN rolled_up & 2 = 0 THEN severity END AS severity,
           CASE WHEN rolled_up & 1 = 0 THEN found_year END AS found_year
    FROM placed
)
GROUP BY ALL
