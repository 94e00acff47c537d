WITH saved AS (
    SELECT * FROM wal_state_log WHERE auditing_id IS NOT NULL AND metatime IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY auditing_id, metatime)
)
SELECT i.id AS issue_id, i.auditing_id, l.id AS log_id, l.to_status AS status, l.metatime AS status_since
FROM issue i ASOF LEFT JOIN saved l ON i.auditing_id = l.auditing_id AND i.metatime >= l.metatime
