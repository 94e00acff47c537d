-- The extracts whose marker has landed, each with its position and its neighbours.
SELECT snapshot, row_number() OVER by_name AS position,
       lag(snapshot) OVER by_name AS previous_snapshot, lead(snapshot) OVER by_name AS next_snapshot
FROM (
    SELECT DISTINCT split_part(file_path, '/', 2) AS snapshot
    FROM staged_records WHERE regexp_full_match(file_path, 'extract/[^/]+/complete')
)
WINDOW by_name AS (ORDER BY snapshot)
