-- uses: manual_procedures
SELECT *, findings / nullif(audits, 0) AS findings_per_audit
FROM (
    SELECT g.id, sort_order, procedure_title, code,
           (SELECT count(*) FROM auditing WHERE list_contains(procedure_codes, g.code)) AS audits,
           (SELECT count(*) FROM issue WHERE guideline_id = g.id) AS findings
    FROM manual_procedures p JOIN guideline g ON g.id = p.id
)
