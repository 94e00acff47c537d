-- uses: feed_records
SELECT file_path, record_no, reason, content FROM feed_records WHERE reason IS NOT NULL
