WITH sides AS (
    SELECT side, lower(table_schema) AS table_schema, lower(table_name) AS table_name,
           lower(column_name) AS column_name, count(*) AS n, if(count(*) = 1, min(data_type), NULL) AS data_type
    FROM catalog_columns
    WHERE table_name IS NOT NULL AND column_name IS NOT NULL
      AND lower(table_schema) NOT IN ('pg_catalog', 'information_schema')
    GROUP BY 1, 2, 3, 4
)
SELECT table_schema, table_name, column_name,
       CASE WHEN s.n > 1 OR t.n > 1 THEN 'ambiguous' WHEN t.n IS NULL THEN 'source_only'
            WHEN s.n IS NULL THEN 'missing_in_source' WHEN s.data_type = 'bytea' THEN 'binary'
            ELSE 'copied' END AS status,
       s.data_type AS source_type, t.data_type AS target_type
FROM (SELECT * FROM sides WHERE side = 'source') s
FULL JOIN (SELECT * FROM sides WHERE side = 'target') t USING (table_schema, table_name, column_name)
