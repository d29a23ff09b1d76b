SELECT as_of, date, start_time, title AS ferrowick
FROM good_records
WHERE regexp_full_match(venue, '[\s\v\x85\p{Z}]*Ferrowick[\s\v\x85\p{Z}]*')
