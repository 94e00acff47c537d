-- The division of each path that has one.
SELECT DISTINCT cc_sort_order, division
FROM audit_universe
JOIN (VALUES
    (1, 'GFPS'), (2, 'GFCS'), (3, 'GFMS'), (4, 'CORP'), (5, 'NonStandard'), (6, 'GFUP'),
    (11, 'GFPS[IT]'), (12, 'GFCS[IT]'), (13, 'GFMS[IT]'), (14, 'CORP[IT]'), (15, 'NonStandard[IT]')
) divisions(code, division)
    ON code = try_cast(regexp_extract(left(cc_sort_order, 4), '^ *([0-9]+) *$', 1) AS INTEGER)
