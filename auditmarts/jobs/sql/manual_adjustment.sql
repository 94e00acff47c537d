SELECT * REPLACE (if(id = 109612, DATE '2023-05-15', change_date) AS change_date) FROM wal_state_log
