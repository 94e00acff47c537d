WITH findings AS (
    SELECT false AS later, id, auditing_id, coalesce(closed, 0) = 0 AS is_open FROM issue
    UNION ALL SELECT true, id, auditing_id, coalesce(closed, 0) = 0 FROM issue_later
), links AS (
    SELECT false AS later, * FROM contains_pu UNION SELECT true, * FROM contains_pu_later
), units AS (
    SELECT later, id, CASE WHEN regexp_full_match(left(cc_sort_order, 4), ' *[0-9]+ *')
                           THEN try_cast(left(cc_sort_order, 4) AS INT) END AS code
    FROM (SELECT false AS later, * FROM audit_universe UNION ALL SELECT true, * FROM audit_universe_later)
    QUALIFY bool_or(active <> 0) OVER (PARTITION BY later, cc_sort_order)
), standing AS (
    SELECT f.id, bool_or(NOT f.later) AS was, bool_or(f.later) AS now,
           CASE WHEN code BETWEEN 1 AND 6 OR code BETWEEN 11 AND 15
                THEN ['GFPS', 'GFCS', 'GFMS', 'CORP', 'NonStandard', 'GFUP'][code % 10] || if(code > 10, '[IT]', '')
                ELSE 'no_division' END AS division
    FROM findings f
    JOIN auditing a ON a.id = f.auditing_id
    LEFT JOIN links l ON l.later = f.later AND l.auditing_id = a.id
    LEFT JOIN units u ON u.later = f.later AND u.id = l.planning_unit_id
    WHERE is_open GROUP BY ALL
)
SELECT division, count(*) FILTER (was) AS opening,
       count(*) FILTER (NOT was AND other.id IS NULL) AS raised,
       count(*) FILTER (NOT was AND NOT other.is_open) AS reopened,
       count(*) FILTER (NOT was AND other.is_open) AS moved_in,
       count(*) FILTER (NOT now AND NOT other.is_open) AS closed,
       count(*) FILTER (NOT now AND other.id IS NULL) AS deleted,
       count(*) FILTER (NOT now AND other.is_open) AS moved_out,
       count(*) FILTER (now) AS closing
FROM standing s LEFT JOIN findings other ON other.id = s.id AND other.later = was
GROUP BY division
