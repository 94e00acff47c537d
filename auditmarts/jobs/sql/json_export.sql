SELECT id, auditing_id, severity, finding_title, exposure, likelihood, found_date, metatime FROM issue
