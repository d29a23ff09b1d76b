SELECT *, bool_and(day IS NULL OR kind IN ('day', 'event')) OVER (PARTITION BY snapshot_id ORDER BY pos) AS in_calendar
FROM calendar_lines
