SELECT cc_sort_order, au_type, count(*) AS row_count, count(*) FILTER (active <> 0) AS active_count
FROM audit_universe GROUP BY ALL HAVING row_count > 1
