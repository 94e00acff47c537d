-- Under the warehouse's usual catalog, these five columns are the ones whose text is converted.
-- uses: date_text_cleanup, suggestion_replica
SELECT table_name, column_name, raw_value, row_count
FROM date_text_cleanup WHERE ends_with(column_name, '_date') AND parsed IS NULL AND raw_value <> ''
UNION ALL
SELECT 'suggestion', 'accepted', s.accepted, count(*)
FROM suggestion s JOIN suggestion_replica r USING (id) WHERE r.accepted IS NULL AND s.accepted <> ''
GROUP BY s.accepted
