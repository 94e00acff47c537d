-- uses: json_extract_to_parquet, finished_snapshots
WITH versions AS (
    SELECT id, full_name, active, valid_date, change_comment, list(DISTINCT snapshot) AS held_in
    FROM json_extract_to_parquet SEMI JOIN finished_snapshots USING (snapshot)
    WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, full_name, active, valid_date, change_comment, opening.snapshot AS valid_from,
       min(closing.snapshot) AS valid_to
FROM versions
JOIN finished_snapshots opening
    ON list_contains(held_in, opening.snapshot) AND list_contains(held_in, opening.previous_snapshot) IS NOT TRUE
LEFT JOIN finished_snapshots closing
    ON closing.position > opening.position AND NOT list_contains(held_in, closing.snapshot)
GROUP BY ALL
