SELECT snapshot_id, pos, wall_clock::DATE AS date, (hour(wall_clock) * 60 + minute(wall_clock))::INT AS start_minute,
    strftime(wall_clock, '%I:%M %p') AS start_time
FROM feed_events
