-- The path segments and titles, from the chapter down, of each guideline that has a place in the manual.
WITH RECURSIVE numbered AS (
    SELECT id, coalesce(parent_id, 0) AS parent_id, title, printf(' %03d', ordinal) AS segment
    FROM guideline WHERE ordinal BETWEEN 0 AND 999
), walk AS (
    SELECT id, [segment] AS segments, [title] AS titles FROM numbered WHERE parent_id = 0
    UNION ALL
    SELECT child.id, walk.segments || [child.segment], walk.titles || [child.title]
    FROM walk JOIN numbered child ON child.parent_id = walk.id AND child.parent_id <> 0
)
SELECT * FROM walk
