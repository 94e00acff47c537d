-- uses: json_extract_to_parquet, finished_snapshots
WITH states AS (
    SELECT snapshot, id, list_sort(list(json_array(full_name, active, valid_date, change_comment)::VARCHAR)) AS state
    FROM (SELECT DISTINCT * FROM json_extract_to_parquet WHERE id IS NOT NULL) GROUP BY ALL
), newer AS (
    SELECT snapshot, previous_snapshot, id, state FROM finished_snapshots JOIN states USING (snapshot)
    WHERE previous_snapshot IS NOT NULL
), older AS (
    SELECT f.snapshot, previous_snapshot, id, state
    FROM finished_snapshots f JOIN states s ON s.snapshot = previous_snapshot
)
SELECT snapshot, id, previous_snapshot,
       CASE WHEN older.state IS NULL THEN 'inserted' WHEN newer.state IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_type
FROM newer FULL JOIN older USING (snapshot, previous_snapshot, id)
WHERE newer.state IS DISTINCT FROM older.state
