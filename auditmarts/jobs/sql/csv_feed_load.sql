-- uses: feed_records
SELECT unit_path, period, measure, amount, remark FROM feed_records WHERE reason IS NULL
