SELECT a_number, count(*) AS row_count, min(id) AS first_id, count(DISTINCT leading_auditor_id) AS lead_count
FROM auditing WHERE a_number IS NOT NULL GROUP BY ALL HAVING row_count > 1
