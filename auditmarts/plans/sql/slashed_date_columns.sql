-- uses: cleaned_text_cells
SELECT table_name, column_name, count(*) AS match_count
FROM cleaned_text_cells WHERE regexp_full_match(value, '[0-9]{4}/[0-9]{2}/[0-9]{2}') GROUP BY ALL
