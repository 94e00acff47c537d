-- uses: manual_tree, entity_master_list, audits_with_lead
WITH units AS (
    SELECT cc_sort_order FROM entity_master_list WHERE au_type = 'Business Unit'
), key_groups(check_name, n) AS (
    SELECT 'manual_path', count(*) FROM manual_tree WHERE sort_order IS NOT NULL GROUP BY sort_order
    UNION ALL SELECT 'entity_key', count(*) FROM entity_master_list GROUP BY cc_sort_order, au_type
    UNION ALL SELECT 'unit_path', count(*) FROM units GROUP BY cc_sort_order
    UNION ALL SELECT 'audit_lead', count(*) FROM audits_with_lead GROUP BY a_number, firstname, lastname
    UNION ALL SELECT 'audit_number', count(*) FROM auditing WHERE a_number IS NOT NULL GROUP BY a_number
    UNION ALL SELECT 'unit_link', count(*) FROM contains_pu GROUP BY auditing_id, planning_unit_id
), totals AS (
    SELECT check_name, coalesce(sum(n), 0)::BIGINT AS rows_checked, count(*) FILTER (n > 1) AS violations,
           max(n) AS max_group
    FROM unnest(['manual_path', 'entity_key', 'unit_path', 'audit_lead', 'audit_number', 'unit_link']) c(check_name)
    LEFT JOIN key_groups USING (check_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'unit_length', count(cc_sort_order), count(*) FILTER (length(cc_sort_order) <> 9), NULL FROM units
)
SELECT *,
       violations = 0 AND (rows_checked > 0 OR check_name NOT IN ('manual_path', 'unit_length', 'audit_lead')) AS passed
FROM totals
