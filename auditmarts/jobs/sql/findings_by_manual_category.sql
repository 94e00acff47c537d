-- uses: manual_tree
SELECT sort_order_a, if(sort_order_a IS NULL, 'uncategorised', cascated_audit_manual) AS cascated_audit_manual,
       severity, count(*) AS findings
FROM issue i LEFT JOIN manual_tree t ON t.id = i.guideline_id
GROUP BY 1, 2, 3
