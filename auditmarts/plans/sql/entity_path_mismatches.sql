SELECT n.id, n.cc_sort_order, p.cc_sort_order AS parent_path,
       CASE WHEN n.cc_sort_order IS NULL THEN 'no_path'
            WHEN coalesce(n.parent_id, 0) = 0 THEN if(regexp_full_match(n.cc_sort_order, ' [0-9]{3}'), NULL, 'bad_root')
            WHEN p.id IS NULL THEN 'no_parent'
            WHEN starts_with(n.cc_sort_order, p.cc_sort_order)
                AND regexp_full_match(substr(n.cc_sort_order, length(p.cc_sort_order) + 1), '\. [0-9]{3}') THEN NULL
            ELSE 'not_under_parent' END AS reason
FROM audit_universe n LEFT JOIN audit_universe p ON p.id = nullif(n.parent_id, 0)
WHERE reason IS NOT NULL
