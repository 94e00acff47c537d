SELECT audit_type, count(*) AS audits, sum(planned_days)::BIGINT AS planned_days
FROM auditing WHERE status = 'open' GROUP BY ALL
