-- uses: audits_with_lead
SELECT *, max(row_count) OVER () AS max_row_count
FROM (SELECT a_number, firstname, lastname, count(*) AS row_count FROM audits_with_lead GROUP BY ALL)
