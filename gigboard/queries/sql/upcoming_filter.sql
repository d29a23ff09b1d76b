SELECT snapshot_id, pos, source, as_of, date, start_time, title FROM good_records WHERE upcoming
