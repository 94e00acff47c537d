WITH listed AS (
    SELECT * FROM catalog_columns WHERE side = 'source' AND table_schema NOT IN ('pg_catalog', 'information_schema')
)
SELECT table_schema, table_name, column_name, data_type, ordinal_position
FROM (SELECT DISTINCT table_schema FROM listed)
LEFT JOIN (SELECT * FROM listed WHERE table_name IS NOT NULL AND table_type = 'BASE TABLE') USING (table_schema)
