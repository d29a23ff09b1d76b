SELECT snapshot_id, pos, line, year, month, day FROM calendar_lines WHERE kind = 'event'
