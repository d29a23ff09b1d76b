SELECT snapshot_id, pos, line FROM calendar_lines
