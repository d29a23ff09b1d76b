SELECT snapshot_id, pos, regexp_extract_all(line, '\d\d?(:\d\d)?[ap]')[-1] AS time,
    CASE WHEN time IS NOT NULL THEN regexp_split_to_array(line, '\d\d?(:\d\d)?[ap]')[-1] END AS title
FROM calendar_lines
WHERE kind = 'event'
