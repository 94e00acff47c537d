-- uses: cleaned_text_cells
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY id))::INTEGER AS sample_no,
       id, value AS sample_value
FROM cleaned_text_cells WHERE regexp_matches(value, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
QUALIFY sample_no <= 3
