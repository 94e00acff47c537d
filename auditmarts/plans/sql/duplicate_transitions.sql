-- uses: described_transitions
SELECT * EXCLUDE (log_id), count(DISTINCT log_id) AS row_count
FROM described_transitions GROUP BY ALL HAVING row_count > 1
