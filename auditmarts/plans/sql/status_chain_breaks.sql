SELECT id, auditing_id, metatime, from_status,
       lag(id) OVER history AS previous_id, lag(to_status) OVER history AS previous_status
FROM (
    SELECT auditing_id, metatime, from_status, to_status, min(id) AS id
    FROM wal_state_log WHERE auditing_id IS NOT NULL AND metatime IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY auditing_id ORDER BY metatime, id)
QUALIFY previous_id IS NOT NULL AND from_status IS DISTINCT FROM previous_status
