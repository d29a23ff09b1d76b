SELECT snapshot_id, pos, source, as_of, date, start_time, title, error
FROM records
WHERE regexp_full_match(venue, '[\s\v\x85\p{Z}]*Ferrowick[\s\v\x85\p{Z}]*')
