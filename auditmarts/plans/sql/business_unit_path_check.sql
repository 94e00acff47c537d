SELECT id, entity_name, cc_sort_order, length(cc_sort_order)::INTEGER AS path_length,
       coalesce(path_length <> 9, false) AS wrong_length, id > min(id) OVER (PARTITION BY cc_sort_order) AS surplus
FROM audit_universe WHERE au_type = 'Business Unit'
QUALIFY wrong_length OR surplus
