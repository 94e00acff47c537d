-- uses: feed_records
SELECT unit_path, period, measure, amount, remark, file_path, record_no
FROM feed_records
WHERE reason IS NULL AND unit_path IS NOT NULL AND period IS NOT NULL AND measure IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY unit_path, period, measure ORDER BY landed_at DESC, file_path DESC, record_no DESC) = 1
