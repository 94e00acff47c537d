-- uses: schema_discovery
SELECT table_schema,
       coalesce(list(DISTINCT table_name ORDER BY table_name) FILTER (table_name IS NOT NULL), []) AS base_tables,
       count(DISTINCT table_name) AS table_count
FROM schema_discovery GROUP BY ALL
