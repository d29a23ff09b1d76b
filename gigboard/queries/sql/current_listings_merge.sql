SELECT snapshot_id, pos, source, as_of, date, start_minute, start_time, title FROM newest_records
