SELECT side, table_schema, table_name, ordinal_position,
       lower(column_name) AS column_name, lower(data_type) AS data_type,
       CASE WHEN lower(data_type) = 'boolean' THEN 'boolean'
            WHEN lower(data_type) IN ('date', 'datetime', 'timestamp', 'timestamp_ntz', 'timestamp_ltz', 'timestamp_tz')
                THEN 'temporal'
            WHEN lower(data_type) IN ('number', 'int', 'integer', 'decimal', 'numeric') THEN 'numeric'
            WHEN lower(data_type) = 'bytea' THEN 'binary'
            ELSE 'other' END AS type_class
FROM catalog_columns WHERE column_name IS NOT NULL
